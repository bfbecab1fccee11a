"""Templates for the standard notices and texts of common public licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence template; ``kind`` is a short ``phrase``, a ``notice`` or the licence ``text``."""

    label: str
    kind: str
    markup: str


def _optional_markup(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _alternatives_markup(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def _wildcard_markup(name: str) -> str:
    return f'<<var;name="{name}";match=".+">>'


_LICENSE = _alternatives_markup("license", "licence")
_GRANTED = f"{_alternatives_markup('licensed', 'released', 'distributed', 'available', 'published')} under"
_GRANTED_THE = f"{_GRANTED} {_optional_markup('the terms of')} the"
_CC_VERSION = _alternatives_markup("1.0", "2.0", "2.5", "3.0", "4.0")

PHRASES = (
    Template("mit", "phrase", "under the MIT License"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
)


def _gnu_templates(label: str, name: str, version: str) -> tuple[Template, Template]:
    short_notice = f"{_GRANTED_THE} GNU {name} {_LICENSE} {_alternatives_markup(f'version {version}', f'v{version}')}"
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} License as published by the Free Software Foundation, {_optional_markup("either")}
        version {version} {_optional_markup("of the License")}
        {_optional_markup("or (at your option) any later version")}"""
    return Template(label, "notice", short_notice), Template(label, "notice", header)


def _creative_commons_templates(label: str, name: str) -> tuple[Template, Template]:
    full_name = (
        f"Creative Commons {name} {_CC_VERSION} {_optional_markup('International')}"
    )
    return Template(label, "notice", f"{label} {_CC_VERSION}"), Template(
        label, "notice", full_name
    )


def _bsd_template(label: str, third_clause: str) -> Template:
    return Template(
        label,
        "text",
        f"""
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: {_optional_markup("1.")} Redistributions
        of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. {_optional_markup("2.")} Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. {third_clause}
        THIS SOFTWARE IS PROVIDED BY {_wildcard_markup("holder")} "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES""",
    )


TEMPLATES = (
    *PHRASES,
    Template("mit", "notice", f"{_GRANTED_THE} MIT {_LICENSE}"),
    Template(
        "mit",
        "text",
        f"""
        {_optional_markup("MIT License")} {_optional_markup("Copyright " + _wildcard_markup("holder"))}
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice {_optional_markup("(including the next paragraph)")}
        shall be included in all copies or substantial portions of the Software.""",
    ),
    Template(
        "apache-2",
        "notice",
        f"""
        {_GRANTED_THE} Apache {_LICENSE} {_optional_markup("Version")} 2.0
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the
        License<<endOptional>>""",
    ),
    _bsd_template("bsd-2-clause", ""),
    _bsd_template(
        "bsd-3-clause",
        f"""
        {_optional_markup("3.")} Neither the name of {_wildcard_markup("organisation")} nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    Template(
        "isc",
        "text",
        f"""
        Permission to use, copy, modify, {_alternatives_markup("and", "and/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    Template(
        "mpl-2",
        "notice",
        f"""
        subject to the terms of the Mozilla Public License, {_alternatives_markup("v.", "version")} 2.0""",
    ),
    Template(
        "unlicense",
        "text",
        "free and unencumbered software released into the public domain",
    ),
    *_gnu_templates("gpl-2", "General Public", "2"),
    *_gnu_templates("gpl-3", "General Public", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser General Public", "2.1"),
    *_gnu_templates("lgpl-3", "Lesser General Public", "3"),
    *_gnu_templates("agpl-3", "Affero General Public", "3"),
    *_creative_commons_templates("cc-by", "Attribution"),
    *_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("cc-by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    *_creative_commons_templates("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template("cc0", "notice", f"CC0 1.0 {_optional_markup('Universal')}"),
    Template(
        "all-rights-reserved",
        "notice",
        f"{_optional_markup('Copyright ' + _wildcard_markup('holder'))} All rights reserved",
    ),
)
