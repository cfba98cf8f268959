"""Places of license phrases against plain Python, and rules with suppression."""

from __future__ import annotations

import re

import pytest

from tests.llm.samples import docs_frame, prose
from thermograph.llm.licenses import PHRASES, scan_licenses, scan_text, signature_rules


def slow_base(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
              for i in range(len(words)) if words[i:i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


TEXTS = [None, "", "MIT License", "the mit-license mit license MIT LICENSE", "mit licenses", "ümit license", "Mit License é",
         "x GNU General\nPublic   License. apache_license", f"{prose(1, 3000)} general public license", "mit license" * 3, "Mit LiCeNsE mIt lICENSE"]


def test_places_of_phrases(spark):
    rows = scan_licenses(docs_frame(spark, TEXTS)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [slow_base(t) for t in TEXTS]
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in rows)
    assert scan_licenses(docs_frame(spark, [])).count() == 0


def test_rules_add_labels_and_suppress_contained_ones():
    assert len(signature_rules()) > 200
    def labels(text):
        return scan_text(text.encode())[5:]

    assert labels("SPDX-License-Identifier: ISC") == ("isc", 1.0)
    assert labels("Licensed under the Mozilla Public License, version 2.0.") == ("mpl", 0.95)
    assert labels("under the Creative Commons Attribution-ShareAlike 4.0 license")[0] == "cc-by-sa"
    assert labels("distributed under the 3-clause BSD license")[0] == "bsd"
    assert labels("a driving licence under the seat") == ("", 0.0)


@pytest.mark.parametrize(("tag", "label"), [
    ("MIT", "mit"), ("Apache-2.0", "apache"), ("GPL-2.0-only", "gpl"), ("LGPL-2.1-or-later", "lgpl"), ("AGPL-3.0", "agpl"),
    ("BSD-3-Clause", "bsd"), ("0BSD", "bsd"), ("MPL-2.0", "mpl"), ("EPL-2.0", "epl"), ("CDDL-1.0", "cddl"), ("EUPL-1.2", "eupl"), ("ISC", "isc"),
    ("Zlib", "zlib"), ("BSL-1.0", "boost"), ("Artistic-2.0", "artistic"), ("Unlicense", "unlicense"), ("WTFPL", "wtfpl"),
    ("OFL-1.1", "ofl"), ("PSF-2.0", "python"), ("Python-2.0", "python"), ("PostgreSQL", "postgresql"), ("OpenSSL", "openssl"), ("MS-PL", "ms-pl"),
    ("MS-RL", "ms-rl"), ("CC0-1.0", "cc0"), ("CC-BY-NC-ND-4.0", "cc-by-nc-nd"), ("CC-BY-NC-SA-4.0", "cc-by-nc-sa"),
    ("CC-BY-NC-4.0", "cc-by-nc"), ("CC-BY-ND-4.0", "cc-by-nd"), ("CC-BY-SA-3.0", "cc-by-sa"), ("CC-BY-4.0", "cc-by"),
    ("GFDL-1.3-or-later", "gfdl"), ("LicenseRef-Proprietary", "proprietary")])
def test_tags_give_their_license(tag, label):
    assert scan_text(f"# SPDX-License-Identifier: {tag}\nimport os".encode())[5:] == (label, 1.0)


def test_short_names_and_joined_tags():
    def labels(text):
        return scan_text(text.encode())[5]

    assert labels("Licensed under CC BY-NC 4.0.") == "cc-by-nc"
    assert labels("It is licensed under the GPL v3.") == labels("released under GPLv3") == "gpl"
    assert labels("available under the LGPLv2.1 or a fee") == "lgpl"
    assert labels("SPDX-License-Identifier: (MIT OR Apache-2.0)") == "apache,mit"
    assert labels("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR EPL-2.0") == "epl,gpl"
    assert labels("The film takes artistic license, and wages are subject to boost or cut.") == ""


@pytest.mark.parametrize(("text", "labels"), [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
     "documentation files (the “Software”), to deal in the Software without restriction", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
     "documentation files (the \"Software\"), to deal with the Software without restriction", "ncsa"),
    (" * Redistributions of source code must retain the above copyright\n *   notice, this list of conditions", "bsd"),
    ("1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce "
     "the above copyright notice. 3. Say: this product includes software developed by the OpenSSL Project", "openssl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice", "isc"),
    ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, "
     "and without a written agreement is hereby granted", "postgresql"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license", "boost"),
    ("// you can redistribute it and/or modify\n// it under the terms of the GNU Affero General Public License", "agpl,gpl"),
    ("You may copy and distribute verbatim copies of the Program’s source code as you receive it", "gpl"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("see https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
])
def test_wording_without_a_name_gives_its_license(text, labels):
    assert scan_text(text.encode())[5] == labels
