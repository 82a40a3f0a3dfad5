"""Standard notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice variant. Matches must contain the ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


# Opening phrases of one-line license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# License names as they appear in one-line notices.
_NAME_TEMPLATES = (
    Template("MIT", "the MIT License", "MIT"),
    Template("ISC", "the ISC License", "ISC"),
    Template("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    Template("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    Template("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    Template("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    Template("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    Template(
        "LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"
    ),
    Template(
        "LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"
    ),
    Template(
        "AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"
    ),
    Template("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        Template(f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"),
    Template("MPL-2.0", _MPL, "Mozilla"),
    Template("GPL-2.0", _GNU.format(kind="", version="2"), "GNU 2"),
    Template("GPL-3.0", _GNU.format(kind="", version="3"), "GNU 3"),
    Template("LGPL-2.1", _GNU.format(kind="Lesser", version="2.1"), "Lesser 2 1"),
    Template("LGPL-3.0", _GNU.format(kind="Lesser", version="3"), "Lesser 3"),
    Template("AGPL-3.0", _GNU.format(kind="Affero", version="3"), "Affero 3"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        template._replace(text=f"{prefix} {template.text}")
        for template in _NAME_TEMPLATES
        for prefix in _NOTICE_PREFIXES
    ),
)
