"""Default license texts and notices for the license scanner, keyed by SPDX ID."""

from __future__ import annotations

from pathlib import Path

_TEXTS_FOLDER = str(Path(__file__).with_name("license_texts"))

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": [
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL v2.1",
    ],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# Creative Commons condition codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Phrases that precede the license name in a one-line notice.
_SUBJECTS = ["", "This work is", "This project is"]
_GRANTS = ["available under", "distributed under", "licensed under", "released under"]

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute
goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the software or the use or other dealings in the software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_FULL_TEXTS_AND_HEADERS = [
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT),
    ("MPL-2.0", _MOZILLA_HEADER),
]


def common_templates() -> list[tuple[str, str]]:
    """Return (license, text) pairs for common one-line notices, SPDX tags, file headers and full license texts."""
    names = _LICENSE_NAMES | {
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {full_name} {version} {scope} License",
        ]
        for code, full_name in _CREATIVE_COMMONS.items()
        for version, scope in [("3.0", "Unported"), ("4.0", "International")]
    }
    prefixes = [f"{subject} {grant}" for subject in _SUBJECTS for grant in _GRANTS]
    notices = [
        (spdx, f"{prefix} {name}")
        for spdx in names
        for name in names[spdx]
        for prefix in prefixes
    ]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in names]
    return [*notices, *tags, *_FULL_TEXTS_AND_HEADERS, *read_templates(_TEXTS_FOLDER)]


def read_templates(folder: str) -> list[tuple[str, str]]:
    """Read a template from each ``<license>.txt`` file in a local folder, such as the SPDX license list texts."""
    return [
        (file.stem, file.read_text("utf-8"))
        for file in sorted(Path(folder).glob("*.txt"))
    ]
