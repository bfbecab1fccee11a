"""Write daily check results to the ``findings`` table for alerting and follow-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daybook.frames import union_all
from daybook.schemas import DAY
from daybook.sinks.folder import Release

FINDINGS = "findings"


def record_findings(
    release: Release, findings: Mapping[str, DataFrame], days: Sequence[date]
) -> None:
    """Replace each check's findings for ``days``. An empty result clears previous findings."""
    all_findings = union_all(
        df.select(
            DAY, lit(check_name).alias("check_name"), "severity", "subject", "message"
        )
        for check_name, df in findings.items()
    )
    partitions = [(check_name, day) for check_name in findings for day in days]
    release.replace(
        FINDINGS, all_findings.coalesce(1), partitions, key=("check_name", DAY)
    )
