"""Texts of common licences and of the notices that name them.

The long ones are files of the package.
"""

import pkgutil
import re
from itertools import product

# Spellings that mean the same in a licence.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "organisation": "organization",
    "https": "http",
    "v2": "version 2",
    "v3": "version 3",
}

# How the text after a copyright notice begins.
GRANT_OPENINGS = [
    "permission is hereby granted", "permission to use", "redistribution and use", "licensed under", "released under",
    "this program is free software", "everyone is permitted",
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """3. Neither the name of {name} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Where the Free Software Foundation was, as copies of different age say.
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA")
_INSTRUCTIONS = re.compile(r"^\W*(?:(?:APPENDIX|Appendix|ADDENDUM): )?How to (?:apply|Apply|use) (?:the|These|this) .*", re.M | re.S)


def _bsd(title: str, names: tuple[str, ...]) -> list[str]:
    """The licence with and without its title, with its conditions numbered and not, for the usual holders."""
    found = []
    for name, (holders, holder) in product(names, [("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS",) * 2, ("REGENTS",) * 2]):
        text = _BSD_GRANT + (_BSD_NAMES.format(name=name) if name else "") + _BSD_DISCLAIMER.format(holders=holders, holder=holder)
        for body in (text, re.sub(r"(?m)^\d\. ", "* ", text)):
            found += [body, *(f"{start}{title}\n{body}" for start in ("", "The "))]
    return found


def _file(name: str) -> list[str]:
    """A licence file as it is spread: with and without instructions at its end, and with any of the publisher's addresses."""
    text = pkgutil.get_data("hourfold.llm", f"licence_files/{name}.txt").decode()
    # Who applies the licence fills in this line, and it then counts as a copyright line.
    filled = re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text)
    bare = _INSTRUCTIONS.sub("", text)
    texts = [text, filled, bare, re.sub(r"\s*END OF TERMS AND CONDITIONS\s*$", "", bare)]
    if _ADDRESS.search(text):
        texts += [_ADDRESS.sub(address, version) for version in texts for address in _ADDRESSES]
        texts += [version.replace("GNU Lesser General", "GNU Library General") for version in texts if name == "GPL-2.0"]
    return list(dict.fromkeys(texts))


LICENCE_TEXTS = {
    "MIT": [
        _MIT_GRANT,
        "MIT License\n" + _MIT_GRANT,
        "The MIT License (MIT)\n" + _MIT_GRANT,
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        _ISC_GRANT + "\n" + _ISC_DISCLAIMER,
        "ISC License\n" + _ISC_GRANT + "\n" + _ISC_DISCLAIMER,
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted.\n" + _ISC_DISCLAIMER,
        "SPDX-License-Identifier: 0BSD",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
}
# Licences known by their full text, and the names that notices give them.
_FULL_TEXTS = {
    "Apache-2.0": (),
    "Artistic-1.0-Perl": (),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GFDL-1.2": ("the GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "GPL-1.0": ("the GNU General Public License, version 1",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": (),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
}
for _name, _titles in _FULL_TEXTS.items():
    _texts = LICENCE_TEXTS.setdefault(_name, [])
    if _name == "BSD-2-Clause":
        _texts += _bsd("BSD 2-Clause License", ("",))
    elif _name == "BSD-3-Clause":
        _texts += _bsd("BSD 3-Clause License", ("the copyright holder", "the University"))
    else:
        _texts += _file(_name)
    _texts += [f"{start} under {title}." for title in _titles for start in ("Licensed", "Released", "This work is licensed")]
    _ends = ("", "-only", "-or-later") if "GPL" in _name or "GFDL" in _name else ("",)
    _texts += [line for end in _ends if (line := f"SPDX-License-Identifier: {_name}{end}") not in _texts]


def copyright_phrases() -> list[str]:
    """Words that follow "copyright" within the licences, such as "holders" and "notice"."""
    found = {word for texts in LICENCE_TEXTS.values() for text in texts for word in re.findall(r"copyright\W+(\w+)", text.lower())}
    return sorted(word for word in found if word.isalpha() and word not in ("c", "by"))
