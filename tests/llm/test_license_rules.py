"""A real example for every license rule."""

import pytest

from ledgerline.llm import licenses

NAMES = """MIT License|Expat License|Apache License, Version 2.0|Apache 2.0 License|Apache Software License 1.1
Simplified BSD License|BSD 2-Clause License|New BSD License|BSD 3-Clause License|BSD-style license|ISC License
zlib/libpng license|Boost Software License - Version 1.0|Unlicense|WTFPL|GNU General Public License, version 2
GNU General Public License v3|GNU General Public License|version 2 of the GNU General Public License
version 3 of the GNU General Public License|GNU GPL v2|GPL 3.0|GPLv2|GNU GPLv3|GNU Lesser General Public License v2.1
GNU Lesser General Public License version 3|GNU Library General Public License|GNU Affero General Public License v3
GNU Free Documentation License|Mozilla Public License 2.0|Mozilla Public License, version 1.1|Eclipse Public License 1.0
Eclipse Public License - v 2.0|CDDL 1.0|European Union Public Licence|Artistic License 2.0|Artistic License
Python Software Foundation License|SIL Open Font License|ODbL|Open Data Commons Open Database License|CC0 1.0
CC BY-NC-ND 4.0|CC BY-NC-SA 4.0|CC BY-NC 4.0|CC BY-ND 4.0|CC BY-SA 3.0|CC BY 4.0
Creative Commons Attribution-NonCommercial-NoDerivatives|Creative Commons Attribution-NonCommercial-ShareAlike
Creative Commons Attribution-NonCommercial|Creative Commons Attribution-ShareAlike|Creative Commons Attribution
public domain""".replace("\n", "|").split("|")
STATEMENTS = ["Licensed under the {}", "subject to the terms of the {}", "See the {}", "{}"]
TAGS = {
    "mit": "MIT", "apache-2": "Apache-2.0", "apache-1": "Apache-1.1", "bsd-2": "BSD-2-Clause", "bsd-3": "BSD-3-Clause",
    "bsd": "0BSD", "isc": "ISC", "zlib": "Zlib", "boost-1": "BSL-1.0", "unlicense": "Unlicense", "wtfpl": "WTFPL",
    "gpl": "GPL-1.0-or-later", "gpl-2": "GPL-2.0-only", "gpl-3": "GPL-3.0-or-later", "lgpl-2": "LGPL-2.1-only",
    "lgpl-3": "LGPL-3.0-only", "agpl-3": "AGPL-3.0-only", "gfdl": "GFDL-1.3-only", "mpl-1": "MPL-1.1", "mpl-2": "MPL-2.0",
    "epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "cddl": "CDDL-1.0", "eupl": "EUPL-1.2", "artistic": "Artistic-1.0",
    "artistic-2": "Artistic-2.0", "psf": "PSF-2.0", "ofl": "OFL-1.1", "odbl": "ODbL-1.0", "cc0": "CC0-1.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-nc": "CC-BY-NC-4.0",
    "cc-by-nd": "CC-BY-ND-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc-by": "CC-BY-4.0",
}
NOTICES = [
    "Under the MIT License", "Apache License, Version 2", "CC-BY-NC", "All rights reserved.", "Proprietary and confidential",
    "Permission is hereby granted, free of charge", "without warranty of any kind",
]


def plain(text):
    return " ".join(text.encode().translate(licenses.BLANKS).decode().split())


def labels(text):
    words = plain(text)
    return {rule.label for rule, _, _ in licenses.findings(words, set(words.split()))}


def test_every_rule_finds_a_real_example():
    texts = [s.format(n) for s in STATEMENTS for n in NAMES] + NOTICES
    texts = [plain(t) for t in texts + [f"SPDX-License-Identifier: {t}" for t in TAGS.values()]]
    idle = [r.pattern.pattern for r in licenses.rules() if not any(r.keyword in t.split() and r.pattern.search(t) for t in texts)]
    assert not idle


@pytest.mark.parametrize("label", TAGS)
def test_identifiers(label):
    phrase = {"cc-by-nc"} if label.startswith("cc-by-nc") else set()  # plain phrases always count
    assert labels(f"// SPDX-License-Identifier: {TAGS[label]} */ int main") == {label} | phrase


def test_combined_identifiers_and_word_orders():
    assert labels("SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR MIT") == {"gpl-2", "mit"}
    assert labels("SPDX-License-Identifier: MIT OR Apache-2.0") == {"mit", "apache-2"}
    assert labels("BSD 3-Clause License") == {"bsd-3"}
