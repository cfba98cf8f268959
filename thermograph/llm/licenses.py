"""Licenses named or quoted in documents, by ordered signature rules.

Every license has keywords; its rules run only on texts that hold one of them.  Rules
come in an order of trust: a machine-readable tag, the wording of a license
text or file header, a grant, a title, a bare name.  Where detections overlap, one that lies inside a more trusted or
longer one is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label: keywords, pattern of the names and SPDX ids. A text with such a name holds one of the keywords.
# Names are matched in lower case with single spaces for all punctuation.
_CC = r"(?:creative commons|cc)(?: by| attribution)"
_CC_END = r"(?: [1234] [05])?(?: international| unported| generic)?(?: public)?"
_GNU_END = r"(?: version)?(?: ?v?[123](?: [0123])?)?(?: only| or later)?"
NAMES = {
    "mit": ((" mit ", " expat "), r"(?:mit(?: x11| 0)?|expat)"),
    "apache": (("apache", " asl "), r"(?:apache(?: software)?(?: license)?(?: version)?(?: ?v?[12](?: [01])?)?|asl ?v?2(?: 0)?)"),
    "gpl": (("gpl", "gnu "), rf"(?:(?:gnu )?gpl|gnu general public license){_GNU_END}"),
    "lgpl": (("lgpl", "lesser", "library"), rf"(?:(?:gnu )?(?:lgpl|lesser (?:gpl|general public license))|gnu library (?:gpl|general public license)){_GNU_END}"),
    "agpl": (("agpl", "affero"), rf"(?:gnu )?(?:agpl|affero (?:gpl|general public license)){_GNU_END}"),
    "bsd": (("bsd",), r"(?:(?:(?:[0234]|two|three|four) clause )?(?:new |modified |simplified |revised )?bsd(?: [1234] clause)?|0bsd)"),
    "mpl": (("mpl", "mozilla"), r"(?:mpl|mozilla public license)(?: version)?(?: ?v?[12](?: [01])?)?"),
    "epl": (("epl", "eclipse"), r"(?:epl|eclipse public license)(?: version)?(?: ?v?[12](?: 0)?)?"),
    "cddl": (("cddl", "distribution"), r"(?:cddl|common development and distribution license)(?: version)?(?: ?v?1(?: [01])?)?"),
    "eupl": (("eupl", "union"), r"(?:eupl|european union public licen[cs]e)(?: version)?(?: ?v?1(?: [012])?)?"),
    "isc": ((" isc ",), r"isc"),
    "zlib": (("zlib",), r"zlib(?: libpng)?"),
    "boost": (("boost", " bsl "), r"(?:boost (?:software )?license(?: version)?(?: 1 0)?|bsl 1 0)"),
    "artistic": (("artistic",), r"artistic (?:license(?: version)?(?: [12] 0)?|[12] 0)"),
    "unlicense": (("unlicense",), r"unlicense"),
    "wtfpl": (("wtfpl",), r"wtfpl"),
    "ofl": ((" ofl", " sil "), r"(?:(?:sil )?ofl|sil open font license)(?: version)?(?: ?v?1 [01])?"),
    "python": (("python", " psf "), r"(?:python software foundation license(?: version)?(?: 2)?|psf(?: license)?(?: version)?(?: 2 0)?)"),
    "postgresql": (("postgresql",), r"postgresql license"),
    "openssl": (("openssl",), r"openssl license"),
    "ms-pl": (("microsoft", " ms pl "), r"(?:microsoft public license|ms pl)"),
    "ms-rl": (("microsoft", " ms rl "), r"(?:microsoft reciprocal license|ms rl)"),
    "cc0": (("cc0", "creative"), r"(?:(?:creative commons )?cc0|creative commons zero)(?: ?v?1 0)?(?: universal)?"),
    "cc-by-nc-nd": ((" cc ", "creative"), rf"{_CC} (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s){_CC_END}"),
    "cc-by-nc-sa": ((" cc ", "creative"), rf"{_CC} (?:nc|non ?commercial) (?:sa|share ?alike){_CC_END}"),
    "cc-by-nc": ((" cc ", "creative"), rf"{_CC} (?:nc|non ?commercial){_CC_END}"),
    "cc-by-nd": ((" cc ", "creative"), rf"{_CC} (?:nd|no ?deriv(?:ative)?s){_CC_END}"),
    "cc-by-sa": ((" cc ", "creative"), rf"{_CC} (?:sa|share ?alike){_CC_END}"),
    "cc-by": ((" cc ", "creative"), rf"{_CC}{_CC_END}"),
    "gfdl": (("gfdl", "documentation"), r"(?:(?:gnu )?(?:gfdl|free documentation license)|gnu fdl)(?: version)?(?: ?v?1 [123])?(?: no invariants| invariants)?(?: only| or later)?"),
    "proprietary": (("proprietary",), r"proprietary license"),
}
# Ids that are common words or products elsewhere count in a tag only.
TAG_IDS = {"python": r"python 2 0(?: 1)?", "postgresql": r"postgresql", "openssl": r"openssl", "proprietary": r"licenseref proprietary",
           "mit": r"x11", "zlib": r"libpng(?: 2 0)?"}
_ANY = "|".join([*(name for _, name in NAMES.values()), *TAG_IDS.values()])
# Forms in which a name is stated, most trusted first: words that each holds, pattern, trust in a detection.
# The group "of", where there is one, is what was detected; a tag can join several licenses.
FORMS = (
    (" spdx license identifier ", r"spdx license identifier (?:(?:{any})(?: with(?: [^ ]+){{1,5}}?)? (?:or|and) )*(?P<of>{name})", 1.0),
    ("distributed under ", r"(?:is |are )?(?:re)?distributed under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?", 0.95),
    ("licensed under ", r"(?:is |are )?(?:re)?licensed under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?", 0.95),
    ("released under ", r"(?:is |are )?(?:re)?released under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?", 0.95),
    ("available under ", r"(?:is |are )?(?:made )?available under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?", 0.9),
    ("subject to ", r"subject to (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?", 0.85),
    ("licen", r"licen[cs]e {name}", 0.8),
    ("licen", r"{name} licen[cs]e", 0.8),
)
# Sentences of license texts and file headers, which need not name their license: label, words that the text
# must hold, pattern. Where two licenses share a sentence, the pattern goes on to the words that tell them apart.
_GRANT = "permission is hereby granted free of charge to any person"
_SOURCE = "redistributions of source code must retain"
_USE = "permission to use copy modify"
_UP_TO = r"(?:[^ ]+ ){0,260}?"
WORDING = (
    ("mit", _GRANT, rf"{_GRANT} obtaining (?:a )?copy of this (?:software|work)(?: and associated documentation(?: files)?)?"),
    ("mit", "to deal in the software without restriction", r"to deal in the software without restriction"),
    ("mit", "governed by an mit", r"governed by an mit(?: style)? licen[cs]e"),
    ("mit", "opensource org licenses mit", r"opensource org licenses mit(?: license)?(?: php| html)?"),
    ("ncsa", "to deal with the software without restriction", rf"{_GRANT} {_UP_TO}to deal with the software without restriction"),
    ("apache", "as defined by sections 1 through 9", r"terms and conditions for use reproduction and distribution as defined by sections 1 through 9"),
    ("apache", "each contributor hereby grants to you a perpetual", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache", "apache org licenses", r"apache org licenses(?: license [12] [01])?"),
    ("apache", "developed by the apache", rf"{_SOURCE} {_UP_TO}developed by the apache (?:software foundation|group)"),
    ("gpl", "under the terms of the gnu general public license", r"(?:redistribute it and or modify it )?under the terms of the gnu general public license"),
    ("gpl", "by contrast the gnu general public license is intended", r"by contrast the gnu general public license is intended to guarantee your freedom"),
    ("gpl", "the gnu general public license is a free copyleft license", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl", "verbatim copies of the program s source code", r"you may copy and distribute verbatim copies of the program s source code"),
    ("gpl", "gnu org licenses", r"gnu org licenses (?:old licenses )?gpl(?: [123] 0)?"),
    ("lgpl", "under the terms of the gnu l", r"(?:redistribute it and or modify it )?under the terms of the gnu (?:lesser|library) general public license"),
    ("lgpl", "general public license incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions"),
    ("lgpl", "verbatim copies of the library s", r"you may copy and distribute verbatim copies of the library s complete source code"),
    ("lgpl", "gnu org licenses", r"gnu org licenses (?:old licenses )?lgpl(?: [23] [01])?"),
    ("agpl", "under the terms of the gnu affero", r"(?:redistribute it and or modify it )?under the terms of the gnu affero general public license"),
    ("agpl", "the gnu affero general public license is a free", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl", "must prominently offer all users interacting", r"your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("agpl", "gnu org licenses", r"gnu org licenses agpl(?: 3 0)?"),
    ("bsd", _SOURCE, rf"{_SOURCE} the (?:above )?copyright notice"),
    ("bsd", "redistributions in binary form must reproduce", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "redistribution and use in source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "governed by a bsd", r"governed by a bsd(?: style)? licen[cs]e"),
    ("bsd", "with or without fee is hereby granted the software",
     rf"{_USE} and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", "with or without fee is hereby granted provided",
     rf"{_USE} and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("hpnd", "its documentation for any purpose",
     rf"{_USE}(?: and)? distribute(?: and sell)? this software and its documentation for any purpose (?:and )?(?:is hereby granted )?without fee"),
    ("postgresql", "without fee and without a written agreement",
     rf"{_USE} and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("zlib", "in no event will the authors be held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "altered source versions must be plainly marked", r"altered source versions must be plainly marked as such"),
    ("mpl", "covered software is provided under this license", r"covered software is provided under this license on an as is basis"),
    ("mpl", "has attached the notice in exhibit a", r"source code form to which the initial contributor has attached the notice in exhibit a"),
    ("mpl", "mozilla org mpl", r"mozilla org mpl(?: [12] [01])?"),
    ("epl", "under the terms of this eclipse public license", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("epl", "eclipse org legal epl", r"eclipse org legal epl(?: v10| v20| 2 0)?"),
    ("cddl", "the combination of files containing original software", r"the combination of files containing original software with files containing modifications"),
    ("eupl", "distributed or communicated by the licensor under this", r"the work or software distributed or communicated by the licensor under this licen[cs]e"),
    ("boost", "to any person or organization obtaining", rf"{_GRANT} or organization obtaining a copy of the software and accompanying documentation"),
    ("boost", "boost org license", r"boost org license 1 0"),
    ("artistic", "some semblance of artistic control", r"the copyright holder maintains some semblance of artistic control"),
    ("artistic", "under which a given free software package may be copied", r"the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("unlicense", "free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "publish use compile sell or distribute this software", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "you just do what the fuck you want to", r"you just do what the fuck you want to"),
    ("ofl", "obtaining a copy of the font software", rf"{_GRANT} obtaining a copy of the font software"),
    ("ofl", "the goals of the open font license", r"the goals of the open font license"),
    ("python", "psf hereby grants licensee", r"psf hereby grants licensee a nonexclusive royalty free world ?wide license"),
    ("openssl", "developed by the openssl project", rf"{_SOURCE} {_UP_TO}developed by the openssl project"),
    ("ms-pl", "conditions and limitations a no trademark license", r"conditions and limitations a no trademark license"),
    ("ms-rl", "conditions and limitations a reciprocal grants", r"conditions and limitations a reciprocal grants"),
    ("cc0", "affirmer hereby overtly", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0", "creativecommons org publicdomain zero", r"creativecommons org publicdomain zero(?: 1 0)?"),
    *((f"cc-{kind}", "creativecommons org licenses", rf"creativecommons org licenses {kind.replace('-', ' ')}(?: [1234] [05])?")
      for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")),
    *((f"cc-{kind}", "terms and conditions of this creative commons", rf"terms and conditions of this {NAMES[f'cc-{kind}'][1]}")
      for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")),
    ("gfdl", "under the terms of the gnu free documentation", r"modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "functional and useful document free", r"functional and useful document free in the sense of freedom"),
    ("proprietary", "unauthorized copying of this", r"unauthorized copying of this (?:file|software|program) via any medium is strictly prohibited"),
)
WORDING_TRUST = 0.95
# Typographic quotes and dashes, which stand for ASCII punctuation in a license text.
_QUOTES = re.compile(rb"(?: |\xe2\x80[\x90-\x9f])+")
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isdigit() and c < 128 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Rule(NamedTuple):
    """A pattern, and what a text must hold for it to match: ``word`` and one of ``keywords``."""

    priority: int
    word: bytes
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    label: str
    trust: float


def _rule(priority: int, word: str, keywords: tuple[str, ...], pattern: str, label: str, trust: float) -> Rule:
    return Rule(priority, word.encode(), tuple(k.encode() for k in keywords),
                re.compile(rf"(?<= ){pattern}(?= )".encode()), label, trust)


@lru_cache(maxsize=1)
def signature_rules() -> list[Rule]:
    """Rules for the wording of licenses and for every form of every name; small priorities first."""
    # The wording comes right after the tag, the first form.
    rules = [_rule(1, word, (word,), pattern, label, WORDING_TRUST) for label, word, pattern in WORDING]
    for priority, (word, form, trust) in zip((0, *range(2, len(FORMS) + 1)), FORMS, strict=True):
        for label, (keywords, name) in NAMES.items():
            if priority == 0 and label in TAG_IDS:
                name = f"(?:{name}|{TAG_IDS[label]})"
            rules.append(_rule(priority, word, keywords, form.format(name=name, any=_ANY), label, trust))
    return sorted(rules, key=lambda rule: rule.priority)


def detections(line: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, trust) of the rules' matches in a line of words, without suppressed ones."""
    held: dict[bytes, bool] = {}

    def holds(word: bytes) -> bool:
        if word not in held:
            held[word] = word in line
        return held[word]

    found = []
    for rule in signature_rules():
        if holds(rule.word) and any(map(holds, rule.keywords)):
            of = "of" if "of" in rule.pattern.groupindex else 0
            found += [(rule.priority, m.start(of), m.end(of), rule.label, rule.trust) for m in rule.pattern.finditer(line)]
    kept: list[tuple[int, int, str, float]] = []
    reach: dict[int, int] = {}  # the furthest end of kept intervals by start
    longest = max((end - start for _, start, end, *_ in found), default=0)
    for _, start, end, label, trust in sorted(found, key=lambda d: (d[0], d[1] - d[2])):
        if not any(reach.get(a, 0) >= end for a in range(end - longest, start + 1)):
            kept.append((start, end, label, trust))
            reach[start] = max(end, reach.get(start, 0))
    return kept


def scan_text(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of phrases with the first and last, labels of the phrases and of all rules, trust."""
    plain = text.translate(_WORDS)
    words = plain.split()
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    if b" license " in line:
        for phrase, label in PHRASES.items():
            at = line.find(key := b" " + phrase.encode() + b" ")
            while at >= 0:
                places.append(at)
                base.add(label)
                at = line.find(key, at + 1)
    first, last = (line.count(b" ", 0, min(places)), line.count(b" ", 0, max(places))) if places else (None, None)
    more = detections(_QUOTES.sub(b" ", line) if b"\xe2\x80" in line else line)
    labels = base | {label for _, _, label, _ in more}
    trust = max([0.8 if base else 0.0, *(t for *_, t in more)])
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), trust


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses of every document.

    ``docs`` needs doc_id and text.  Returns n_words, n_base (places where a
    phrase stands), first_word and last_word (null without a place),
    base_labels and labels, both sorted and joined by commas, and score, the
    trust in the surest detection.  A null text is empty.  Repeated rows and
    rows without a doc_id each have their result.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(t.as_py() or b"") for t in batch["text"]]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
