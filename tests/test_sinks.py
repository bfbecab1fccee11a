import csv
import io
from pathlib import Path

import pytest

from daybook.concurrency import run_concurrently
from daybook.filesystem import Location
from daybook.frames import create_local_dataframe
from daybook.operators.sheets import Bundle, Sheet
from daybook.schemas import DAY
from daybook.sinks.files import publish_bundles
from daybook.sinks.folder import Release, repartition_by_folder
from daybook.sources import published
from daybook.workspace import materialize, scratch_scope
from tests.helpers import (
    to_multiset,
    get_field_values,
    read_published_sheets,
    collect_rows,
)

SCHEMA = "business_date date, row_pos bigint, note string"


def write_notes(release, rows, days):
    df = repartition_by_folder(create_local_dataframe(release.spark, rows, SCHEMA), DAY)
    release.replace("notes", df, days, folders=[DAY])


def publish(out, rows, days, **options):
    df = create_local_dataframe(out.spark, rows, SCHEMA)
    sheet = Sheet(
        "Notes", {"POS": "row_pos", "NOTE": "note"}, df, quantity="row_pos", **options
    )
    with out.release() as release:
        return publish_bundles(release, [Bundle.of(sheet)], days)


def test_rerun_overwrites_target_partitions_even_with_empty_input(out):
    with out.release() as release:
        days = [get_field_values(0), get_field_values(1), get_field_values(2)]
        write_notes(
            release, [(day, position, "old") for position, day in enumerate(days)], days
        )
    with out.release() as release:
        write_notes(
            release,
            [(get_field_values(1), 1, "new")],
            [get_field_values(1), get_field_values(2)],
        )
    assert collect_rows(out.read("notes")) == to_multiset(
        [(get_field_values(0), 0, "old"), (get_field_values(1), 1, "new")]
    )
    assert out.read("notes", [get_field_values(2)]).isEmpty()
    with out.release() as release:
        write_notes(release, [], [get_field_values(1)])
    assert collect_rows(out.read("notes")) == to_multiset(
        [(get_field_values(0), 0, "old")]
    )


def test_aborted_release_is_not_visible_and_is_listed_as_unused(out):
    with out.release() as release:
        write_notes(release, [(get_field_values(), 1, "kept")], [get_field_values()])
    with pytest.raises(RuntimeError), out.release() as aborted_release:
        write_notes(
            aborted_release,
            [(get_field_values(), 2, "half done")],
            [get_field_values()],
        )
        raise RuntimeError("stopped")
    assert collect_rows(out.read("notes"), "note") == to_multiset([("kept",)])
    assert published.unused_paths(out) == [
        f"{out.root}/tables/notes/release={aborted_release.id}"
    ]


def test_second_concurrent_commit_is_rejected(spark, out):
    stale_release = Release(spark, out.root)
    committed_release = Release(spark, out.root)
    committed_release.commit()
    with pytest.raises(FileExistsError):
        stale_release.commit()


def test_reading_an_unpublished_table_fails(out):
    with pytest.raises(FileNotFoundError):
        out.read("notes")


def test_large_sheet_is_split_in_order_and_round_trips(out, small_tasks):
    notes = [
        "plain",
        " spaced ",
        'a "quote"',
        "a,comma",
        "two\nlines",
        "back\\slash",
        "NOTE",
        None,
    ]
    rows = [
        (get_field_values(), position, notes[position % len(notes)])
        for position in range(400)
    ]
    manifest = publish(out, rows[::-1], [get_field_values(0), get_field_values(1)])

    totals = collect_rows(manifest, DAY, "row_count", "qty_total")
    assert totals == to_multiset(
        [(get_field_values(0), 400, 79800), (get_field_values(1), 0, 0)]
    )
    assert len(published.list_sheet_files(out, manifest.first())) > 1
    csv_rows = list(
        csv.reader(
            io.StringIO(read_published_sheets(out, get_field_values(0))["Notes"])
        )
    )
    assert csv_rows == [
        ["POS", "NOTE"],
        *([str(pos), note or ""] for _, pos, note in rows),
    ]
    assert read_published_sheets(out, get_field_values(1)) == {"Notes": "POS,NOTE\n"}
    assert collect_rows(published.read_sheet(out, "Notes")) == to_multiset(
        (business_day, str(position), note) for business_day, position, note in rows
    )
    verification = published.verify_files(out)
    assert collect_rows(verification, "rows_found", "agrees") == to_multiset(
        [(400, True), (0, True)]
    )


def test_headerless_file_is_published_when_rerun_has_no_rows(out):
    publish(
        out, [(get_field_values(), 1, "old")], [get_field_values()], has_header=False
    )
    manifest = publish(out, [], [get_field_values()], has_header=False)
    assert len(published.list_sheet_files(out, manifest.first())) == 1
    assert read_published_sheets(out, get_field_values()) == {"Notes": ""}
    unused_path_roots = [
        path.removeprefix(out.root).split("/")[1]
        for path in published.unused_paths(out)
    ]
    assert unused_path_roots == ["files", "tables", "index"]


def test_verification_detects_truncated_file(out):
    manifest = publish(
        out,
        [(get_field_values(), 1, "a"), (get_field_values(), 2, "b")],
        [get_field_values()],
    )
    (part_file,) = published.list_sheet_files(out, manifest.first())
    Path(part_file.removeprefix("file:")).write_text("POS,NOTE\n1,a\n")
    verification = published.verify_files(out)
    assert collect_rows(
        verification, "row_count", "rows_found", "agrees"
    ) == to_multiset([(2, 1, False)])


def test_verification_detects_corruption_with_unchanged_row_count(out):
    # Corrupt the header, a quantity's value, its format, and the field count (too many, too few).
    corruptions = [
        ("POS,", "POX,"),
        ("1,a", "7,a"),
        ("1,a", "?,a"),
        ("1,a", "1,a,x"),
        ("1,a", "1"),
    ]
    days = [get_field_values(offset) for offset in range(len(corruptions) + 1)]
    manifest = publish(out, [(day, 1, "a") for day in days], days)
    for entry, corruption in zip(sorted(manifest.collect()), corruptions):
        file = Path(published.list_sheet_files(out, entry)[0].removeprefix("file:"))
        file.write_text(file.read_text().replace(*corruption))
    expected = [(day, 1, day == days[-1]) for day in days[1:]] + [(days[0], 2, False)]
    assert collect_rows(
        published.verify_files(out), DAY, "rows_found", "agrees"
    ) == to_multiset(expected)


def test_line_breaks_within_fields_round_trip(out):
    rows = [
        (get_field_values(), position, note)
        for position, note in enumerate(["a\rb", "a\r\nb", "a\nb", "a\r", "\\"])
    ]
    publish(out, rows, [get_field_values()])
    assert collect_rows(published.read_sheet(out, "Notes"), "NOTE") == to_multiset(
        row[2:] for row in rows
    )


def test_compaction_leaves_each_partition_in_one_release(spark, out):
    for number in range(3):
        with out.release() as release:
            df = create_local_dataframe(
                spark,
                [(get_field_values(number // 2), number)],
                f"{DAY} date, n bigint",
            )
            release.append(
                "numbers", df, [get_field_values(number // 2)], folders=[DAY]
            )
    with out.release() as release:
        release.compact()
    assert collect_rows(out.read("numbers")) == to_multiset(
        [(get_field_values(0), 0), (get_field_values(0), 1), (get_field_values(1), 2)]
    )
    assert len(out.read("numbers").inputFiles()) == 2


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df, "passing"))
        files = [Location(spark, path) for path in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and outer_df.count() == 3
