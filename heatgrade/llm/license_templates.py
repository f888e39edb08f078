"""Default licence templates, used when a scan is not given custom ones."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version. This {work} is distributed in the hope that
    it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""


def _name_templates(short_name: str, full_name: str, version: str) -> list[str]:
    return [f"[{full_name}], version [{version}]", f"[{short_name} {version}] License"]


def _gnu_templates(
    short_name: str, full_name: str, version: str, work_type: str = "program"
) -> list[str]:
    header = _GNU_HEADER.format(work=work_type, name=full_name, version=version)
    return [*_name_templates(short_name, full_name, version), header]


def _creative_commons_templates(short_name: str, full_name: str) -> list[str]:
    return [
        f"[CC {short_name}] 4.0 License",
        f"[Creative Commons {full_name}] 4.0 International License",
    ]


# Maps each SPDX identifier to the names notices use for the licence and its standard header or text.
# Square brackets mark the phrases a notice must contain to match that name.
TEMPLATES = {
    "AGPL-3.0": _gnu_templates("AGPL", "GNU Affero General Public License", "3"),
    "Apache-2.0": [
        "[Apache License], Version [2.0]",
        "[Apache 2.0] License",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": ["[BSD 2-Clause] License", _BSD_TEXT.format(third_clause="")],
    "BSD-3-Clause": [
        "[BSD 3-Clause] License",
        _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    ],
    "BSL-1.0": _name_templates("BSL", "Boost Software License", "1.0"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["[CC0] 1.0 License", "[CC0] 1.0 Universal Public Domain Dedication"],
    "CDDL-1.0": _name_templates(
        "CDDL", "Common Development and Distribution License", "1.0"
    ),
    "EPL-1.0": _name_templates("EPL", "Eclipse Public License", "1.0"),
    "EPL-2.0": _name_templates("EPL", "Eclipse Public License", "2.0"),
    "EUPL-1.2": _name_templates("EUPL", "European Union Public Licence", "1.2"),
    "GPL-2.0": _gnu_templates("GPL", "GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GPL", "GNU General Public License", "3"),
    "ISC": [
        "[ISC] License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS.""",
    ],
    "LGPL-2.1": _gnu_templates(
        "LGPL", "GNU Lesser General Public License", "2.1", "library"
    ),
    "LGPL-3.0": _gnu_templates(
        "LGPL", "GNU Lesser General Public License", "3", "library"
    ),
    "MIT": [
        "[MIT] License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    ],
    "MPL-2.0": [
        "[Mozilla Public License], version [2.0]",
        "[MPL 2.0] License",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        "[Unlicense]",
        "This is free and [unencumbered software] released into the public domain.",
    ],
    PROPRIETARY_LICENSE: ["[All rights reserved]."],
}


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return `TEMPLATES` as a DataFrame of `license`, `text` and `needs` (the bracketed phrases)."""
    rows = [
        {"license": spdx_id, "text": text, "needs": re.findall(r"\[(.*?)]", text)}
        for spdx_id, texts in TEMPLATES.items()
        for text in texts
    ]
    schema = "array<struct<license: string, text: string, needs: array<string>>>"
    template_array = F.from_json(F.lit(json.dumps(rows)), schema)
    return spark.range(1, numPartitions=1).select(F.inline(template_array))
