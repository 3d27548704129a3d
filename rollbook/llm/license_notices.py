"""Common license notice texts, labelled with their SPDX identifiers where available."""

from __future__ import annotations

# Creative Commons license variants, mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# (code, version, name, jurisdiction) for each variant. Version 3.0 abbreviates "Derivatives" to "Derivs".
_CREATIVE_COMMONS_VERSIONS = [
    *[
        (code, "3.0", name.replace("Derivatives", "Derivs"), "Unported")
        for code, name in _CREATIVE_COMMONS.items()
    ],
    *[(code, "4.0", name, "International") for code, name in _CREATIVE_COMMONS.items()],
]

# One-line declarations, plus excerpts from license texts that are unique among the licenses listed here.
_DECLARATIONS = [
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *[
        ("EPL-2.0", f"Eclipse Public License {prefix}2.0")
        for prefix in ["", "v", "v. ", "Version "]
    ],
    ("GFDL", "GNU Free Documentation License"),
    ("GPL", "terms of the GNU General Public License as published"),
    ("GPL", "GNU General Public License, version 1"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    *[
        (f"GPL-{n}.0", f"GNU {name} v{n}")
        for n in [2, 3]
        for name in ["General Public License", "GPL"]
    ],
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "GNU Library General Public License"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    *[
        ("MPL-2.0", f"Mozilla Public License {prefix}2.0")
        for prefix in ["", "v", "v. ", "Version "]
    ],
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
    *[
        (f"CC-{code}-{version}", f"CC {code} {version}")
        for code in _CREATIVE_COMMONS
        for version in ["3.0", "4.0"]
    ],
    *[
        (f"CC-{code}-{version}", f"Commons {name} {version}")
        for code, version, name, _ in _CREATIVE_COMMONS_VERSIONS
    ],
]

# A family name such as LGPL is a prefix of all its members' SPDX tags. For families where some members have their own
# entries, the remaining members are listed here.
_EXTRA_FAMILY_LICENSES = {"BSD": ["BSD-1-Clause", "BSD-4-Clause"], "GPL": ["GPL-1.0"]}
_SPDX_TAGS = [
    (name, f"SPDX-License-Identifier: [[{tag}]]")
    for name in sorted({name for name, _ in _DECLARATIONS} - {"all-rights-reserved"})
    for tag in _EXTRA_FAMILY_LICENSES.get(name, [name])
]

_GNU_GRANT = "as published by the Free Software Foundation, {version} of the License, or (at your option) any later version."
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of [[the {name}]] Public "
    f"License {_GNU_GRANT} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} Public "
    "License for more details."
)

# Standard headers, or the full text for licenses without one. Related licenses differ by only a few words, so a match
# must contain the [[required phrases]] verbatim.
_HEADERS_AND_TEXTS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.[[apache.org/licenses/LICENSE-2.0]] Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    # BSD variants with more clauses also contain this entire text, so it identifies only the family.
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
        'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
        "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
        "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
        "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
        "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
        "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/[[epl-2.0]]/",
    ),
    (
        "GFDL",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation; with no "
        "Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the "
        'section entitled "GNU Free Documentation License".',
    ),
    (
        "AGPL-3.0",
        _GNU_HEADER.format(name="GNU Affero General", version="either version 3"),
    ),
    ("GPL", _GNU_HEADER.format(name="GNU General", version="either version 1")),
    (
        "GPL-2.0",
        "[[GNU General Public]] License "
        + _GNU_GRANT.format(version="[[either version 2]]"),
    ),
    (
        "GPL-3.0",
        "[[GNU General Public]] License "
        + _GNU_GRANT.format(version="[[either version 3]]"),
    ),
    ("LGPL", _GNU_HEADER.format(name="GNU Lesser General", version="either version 3")),
    (
        "LGPL",
        _GNU_HEADER.format(name="GNU Library General", version="either version 2"),
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice [[appear in all]] copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright "
        "laws, the author or authors of this software dedicate any and all copyright interest in the software to the "
        "public domain. We make this dedication for the benefit of the public at large and to the detriment of our "
        "heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all "
        'present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT '
        "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    *[
        (
            f"CC-{code}-{version}",
            f"This work is licensed under the Creative Commons {name} {version} {jurisdiction} License. To view a copy of "
            f"this license, visit https://creativecommons.org/[[licenses/{code.lower()}/{version}]]/",
        )
        for code, version, name, jurisdiction in _CREATIVE_COMMONS_VERSIONS
    ],
]

NOTICES: list[tuple[str, str]] = [*_DECLARATIONS, *_SPDX_TAGS, *_HEADERS_AND_TEXTS]

# Some licenses mention other licenses in their terms and appendices. This maps the start marker of each such section to
# its possible end markers, all lowercased and with punctuation removed.
LICENSE_BODY_MARKERS = {
    "everyone is permitted to copy and distribute verbatim copies of this license document": [
        "end of terms and conditions",
        "choose that version for the library",
        "to permit their use in free software",
    ],
    "how to apply these terms to your new": [
        "public license instead of this license",
        "that s all there is to it",
        "how to apply and follow the gnu agpl",
    ],
    "mozilla public license version 2 0 1 definitions": [
        "as defined by the mozilla public license v 2 0"
    ],
}
