"""Text templates for common licences and licence notices, keyed by SPDX identifier if one exists.

Square brackets mark the words that distinguish a notice from similar ones. Long licences are stored
verbatim in ``licence_terms``. The AGPL and the Creative Commons licences other than CC0 are matched
by their notices only.
"""

from importlib import resources

_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_NO_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE_HEADER = """\
Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the
[{name}] as published by the Free Software Foundation, either [version {version}] of the License,
or (at your option) any later version."""

_MPL_HEADER = """\
This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy
of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_LICENCES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_CC_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Licence names as they appear in one-line notices, and the prefixes that introduce them.
_LICENCE_NAMES = [
    ("MIT", "the [MIT] License"),
    ("ISC", "the [ISC] License"),
    ("Apache-2.0", "the [Apache] License, Version [2.0]"),
    ("Apache-2.0", "the [Apache] License [2.0]"),
    ("BSD-2-Clause", "the [BSD 2-Clause] License"),
    ("BSD-3-Clause", "the [BSD 3-Clause] License"),
    ("MPL-2.0", "the [Mozilla] Public License, version [2.0]"),
    ("CC0-1.0", "[CC0] 1.0 Universal"),
    *(
        (spdx, f"the [{name}], version [{version}]")
        for spdx, (name, version) in _GNU_LICENCES.items()
    ),
    *(
        (f"CC-{terms}-{version}", wording)
        for terms, name in _CREATIVE_COMMONS.items()
        for version, edition in _CC_EDITIONS.items()
        for wording in (
            f"[CC {terms} {version}]",
            f"a Creative [Commons {name} {version}] {edition} License",
        )
    ),
]
_NOTICE_PREFIXES = ["Licensed", "Released", "Distributed"]

FULL_LICENCE_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in (resources.files(__package__) / "licence_terms").iterdir()
)

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    ("All-Rights-Reserved", "[All rights reserved]."),
    *(
        (spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENCES.items()
    ),
    *(
        (spdx, f"{prefix} [under] {name}.")
        for spdx, name in _LICENCE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        (spdx, f"[SPDX-License-Identifier: {spdx}]")
        for spdx in dict([*_LICENCE_NAMES, *FULL_LICENCE_TEXTS])
    ),
    # Brackets in the full licence texts mark placeholders, which a copy is not required to keep.
    *((spdx, terms.replace("[", "(")) for spdx, terms in FULL_LICENCE_TEXTS),
]
