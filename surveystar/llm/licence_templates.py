"""Default templates for licence scanning, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence identifier and one reference text to match against."""

    licence: str
    text: str


# One-line notices are generated by combining each prefix with each licence name.
_STATEMENT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0-only", "the GNU General Public License, version 2"),
    ("GPL-3.0-only", "the GNU General Public License, version 3"),
    ("LGPL-2.1-only", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS_TERMS),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {full_name} 4.0 International License")
        for terms, full_name in _CREATIVE_COMMONS_TERMS.items()
    ),
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the License,
    or (at your option) any later version."""

# The identifying paragraph from each licence's standard header or full text.
_PARAGRAPHS = {
    "LicenseRef-all-rights-reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format("General", "2"),
    "GPL-3.0-or-later": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1-or-later": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General", "3"),
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The heading of each long licence's full text.
_HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-2.0-only": "GNU General Public License Version 2, June 1991",
    "GPL-3.0-only": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1-only": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0-only": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0-only": "GNU Affero General Public License Version 3, 19 November 2007",
}

# Maps a licence to the base licence whose full text it contains.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}

COMMON_TEMPLATES = (
    *(
        Template(licence, f"{prefix} {name}")
        for licence, name in _NAMES
        for prefix in _STATEMENT_PREFIXES
    ),
    *(
        Template(licence, text)
        for licence, text in (*_PARAGRAPHS.items(), *_HEADINGS.items())
    ),
    *(
        Template(licence, f"SPDX-License-Identifier: {licence}")
        for licence in dict(_NAMES) | _PARAGRAPHS
    ),
)
