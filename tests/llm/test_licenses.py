import random
import re

import pytest

from pitchledger.llm.license_rules import RULES, UNKNOWN_LICENSE
from pitchledger.llm.licenses import match_rules, recognise, scan_licenses
from tests.llm.corpus import collect_by_doc_id, make_documents_df, make_document_rows

# Abridged public license notices with a fictional copyright holder.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Ltd. and others. All rights reserved.\n"
BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    " the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. The name of the holder may not be used to endorse or promote products derived from this software without"
    " specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE HOLDER "AS IS" AND ANY EXPRESS OR\n * IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to use it.",
    "The above copyright notice and this permission notice shall be included in all copies of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
LESSER_GPL = (
    "# This is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser\n"
    "# General Public License as published by the Free Software Foundation; either version 2.1 of the\n"
    "# License, or (at your option) any later version."
)
GNU_HEADING = (
    "GNU {} LICENSE\n Version {}\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n"
    " Everyone is permitted to copy and distribute verbatim copies\n of this license document.\n\n"
)
GNU_BODY = (
    "Other software is covered by the GNU Lesser General Public License instead. There is no warranty. It is safest to"
    f" attach them to the start of each source file to state the exclusion of warranty.\n\n{LESSER_GPL}"
    " You should have received a copy of the GNU General Public License.\n\n"
)
FULL_GPL = GNU_HEADING.format("GENERAL PUBLIC", "2, June 1991") + GNU_BODY
FULL_MPL = (
    "MOZILLA PUBLIC LICENSE\n Version 1.1\n\nThe contents of this file are subject to the Mozilla Public License"
    " Version 1.1. All Rights Reserved. A recipient may use your version of this file under either the MPL or another."
)
ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use"
    " this software for any purpose, including commercial applications."
)
PYTHON = (
    "PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to use Python, provided that"
    ' "Copyright (c) 2001 Python Software Foundation; All Rights Reserved" is retained.'
)
GFDL = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
    " Documentation License, Version 1.3 or any later version."
)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Released under the MIT Licence.", ["MIT"]),
        (
            'Licensed under the Apache License, Version 2.0 (the "License").',
            ["Apache-2.0"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("distributed under GPLv2 or later", ["GPL-2.0-or-later"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (
            "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
            ["CC-BY-SA-3.0"],
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            ["MPL-2.0"],
        ),
        ("License: BSD 3-Clause", ["BSD-3-Clause"]),
        (
            "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Some-exception)",
            ["MIT", "GPL-2.0-only"],
        ),
        (LESSER_GPL, ["LGPL-2.1-or-later"]),
        (GFDL, ["GFDL-1.3-or-later"]),
        (ZLIB, ["Zlib"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("Licensed under the European Union Public Licence (EUPL) v1.2.", ["EUPL-1.2"]),
        ("Eclipse Public License - v 2.0\n\nThis license has terms.", ["EPL-2.0"]),
        (
            "Apache License\n Version 2.0, January 2004\n\nThis license has terms.",
            ["Apache-2.0"],
        ),
        (FULL_GPL, ["GPL-2.0"]),
        (FULL_GPL + " ".join(MIT), ["GPL-2.0", "MIT"]),
        (
            GNU_HEADING.format("LESSER GENERAL PUBLIC", "3, 29 June 2007") + FULL_GPL,
            ["LGPL-3.0", "GPL-2.0"],
        ),
        (FULL_MPL, ["MPL-1.1"]),
        (COPYRIGHT_NOTICE + "\n * ".join(BSD), ["BSD-3-Clause"]),
        (" ".join(BSD[:3] + BSD[4:]), ["BSD-2-Clause"]),
        (" ".join(MIT), ["MIT"]),
        (" ".join(MIT[::2]), ["MIT-0"]),
        (" ".join(reversed(BSD)), [UNKNOWN_LICENSE]),
        (
            " ".join([*BSD[:3], "No license is given for military use.", BSD[4]]),
            [UNKNOWN_LICENSE],
        ),
        (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"]),
        (
            f"{COPYRIGHT_NOTICE} Other words. Released under the MIT License.",
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        (
            "This is not licensed under the MIT License, and it isn't released under the GPL.",
            [],
        ),
        ("We compared the Apache License with the GPL. Das geht mit Lizenz.", []),
        ("This file may not be distributed under the MIT License.", []),
        ("This code cannot be released under the GPL.", []),
        (
            "It may not, under any circumstances, be copied, sold and distributed under the MIT License.",
            [],
        ),
        ("No code, data or text is licensed under the MIT License.", []),
        ("This work has not yet been placed in the public domain.", []),
        (
            "Is it licensed under MIT? If it were released under the GPL, we would say so.",
            [],
        ),
        ("Copyright 1999. Published by MIT Press.", []),
        (
            "We do not claim, in any way, that the code and data are licensed under the MIT License.",
            [],
        ),
        (
            "This project will be released under the MIT License. It is not MIT licensed.",
            [],
        ),
        ("This project is MIT licensed.", ["MIT"]),
        (
            "You may use, modify and distribute this code under the BSD 2-Clause License.",
            ["BSD-2-Clause"],
        ),
        (
            "Unlike the core, which is licensed under MIT, this module is proprietary.",
            ["LicenseRef-Proprietary"],
        ),
        (
            "Licensed under the MIT License for non-commercial use only.",
            ["MIT", "LicenseRef-Non-Commercial"],
        ),
        (
            "Released under the Example Public License. Parts are released under MIT.",
            [UNKNOWN_LICENSE, "MIT"],
        ),
        (
            "The code is licensed under the MIT License; the data under CC BY-NC 4.0.",
            ["MIT", "CC-BY-NC-4.0"],
        ),
        ("This is not licensed under the GPL but under the MIT License.", ["MIT"]),
        ("Licensed under the MIT License, not the GPL or the MPL.", ["MIT"]),
        ("This is not a toy, and it is released under the MIT License.", ["MIT"]),
        (
            "If not stated otherwise, all code (not the data) is licensed under the ISC License.",
            ["ISC"],
        ),
        ("# Do not edit\n# Licensed under the MIT License", ["MIT"]),
        ("It may not be copied except under the terms of the GNU GPL v3.", ["GPL-3.0"]),
        (
            "Licensed under Creative Commons Attribution No Derivatives 4.0.",
            ["CC-BY-ND-4.0"],
        ),
        (
            "This project is dual licensed under the MIT License and the GNU General Public License, version 3.",
            ["MIT", "GPL-3.0"],
        ),
        (
            "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
            ["Apache-2.0", "MIT"],
        ),
        (
            "Licensed under the MIT license (see http://x.example/gpl) or the MPL 2.0.",
            ["MIT", "MPL-2.0"],
        ),
        ("Available under the MIT, BSD, and LGPL licenses.", ["MIT", "BSD", "LGPL"]),
        (
            "Released under the MIT License and the Example Commercial License.",
            ["MIT", UNKNOWN_LICENSE],
        ),
        (
            "Released under the Example Commercial License or the MIT License.",
            [UNKNOWN_LICENSE, "MIT"],
        ),
        (
            "You can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License.",
            ["GPL-2.0"],
        ),
        (
            f"{COPYRIGHT_NOTICE}Use of this source code is governed by a BSD-style license found in the LICENSE file.",
            ["BSD"],
        ),
        (
            f"{COPYRIGHT_NOTICE}Homepage: https://x.example\nLicense: 3-clause BSD",
            ["BSD-3-Clause"],
        ),
        (
            f"{COPYRIGHT_NOTICE * 3}\nAdditional copyrights may follow\n\n$HEADER$\n\n{' '.join(BSD)}",
            ["BSD-3-Clause"],
        ),
        (
            f"{COPYRIGHT_NOTICE} Our own work.\n\n{COPYRIGHT_NOTICE}{' '.join(MIT)}",
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        (PYTHON, ["Python-2.0"]),
        (
            " ".join(BSD).replace(
                "THE HOLDER", "THE COPYRIGHT HOLDERS" + " A. EXAMPLE," * 300
            ),
            ["BSD-3-Clause"],
        ),
    ],
)
def test_identifies_licenses_from_sentence_sequences(text, names):
    assert [name for name, _, _ in recognise(text)[1]] == names


def test_scan_returns_offsets_sentence_ids_and_most_restrictive_kind(spark):
    notice = "Licensed under CC BY-NC 4.0."
    texts = [
        f"Released under MIT. {'Más texto. ' * 9000}{notice} Fin.",
        "A driving licence.",
        "Plain.",
        None,
    ]
    rows_by_id = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, make_document_rows(texts)))
    )
    assert (rows_by_id[0]["licenses"], rows_by_id[0]["sentence_ids"]) == (
        ["CC-BY-NC-4.0", "MIT"],
        ["MITGrant", "CCGrant"],
    )
    assert texts[0][slice(*rows_by_id[0]["notices"][1][1:])] == notice
    assert [rows_by_id[doc_id]["license_kind"] for doc_id in range(4)] == [
        "restricted",
        "unknown",
        "none",
        "none",
    ]


def test_unknown_license_kind_takes_precedence_over_permissive(spark):
    expected_kinds = {
        "MIT AND BUSL-1.1": "unknown",
        "MITNFA": "unknown",
        "GPL-2.0+ AND BUSL-1.1": "copyleft",
    }
    expected_kinds |= {"MIT-0 OR CC0-1.0": "permissive", "BSD-3-Clause": "permissive"}
    scanned_df = scan_licenses(
        make_documents_df(
            spark,
            make_document_rows(
                f"SPDX-License-Identifier: {expression}"
                for expression in expected_kinds
            ),
        )
    )
    assert [
        row["license_kind"] for _, row in sorted(collect_by_doc_id(scanned_df).items())
    ] == list(expected_kinds.values())


@pytest.mark.parametrize("piece", ["(not) ", "not; ", "and x "])
def test_parses_very_long_sentence_in_single_pass(piece):
    assert recognise("Licensed under MIT " + piece * 10_000)[0] == ["MITGrant"]


def naive_matches(sentence_ids):
    """Match each rule as a regex over the sentence IDs, masking matched spans so later rules cannot reuse them."""
    encoded, matches = "".join(f"<{name}>" for name in sentence_ids), []
    for name, steps in RULES:
        pattern = re.sub(
            r"(\w+)(\?)?",
            lambda step: f"(?:<{step[1]}>){'?+' if step[2] else ''}",
            steps,
        )
        pattern = re.sub(
            r"\.\.\.(\S+)", r"(?>(?:<\\w+(?<!Title)>)*?\1)", pattern
        ).replace(" ", "")
        matches += [
            (name, *(encoded[:offset].count("<") for offset in match.span()))
            for match in re.finditer(pattern, encoded)
        ]
        encoded = re.sub(pattern, lambda match: "<>" * match[0].count("<"), encoded)
    return sorted(matches, key=lambda match: match[1])


def test_match_rules_agrees_with_regex_reference():
    rng = random.Random(32)
    sequences = [re.findall(r"\w+", steps) for _, steps in RULES]
    for _ in range(1500):
        sentence_ids = sum(
            rng.choices(sequences, list(map(len, sequences)), k=rng.randrange(6)), []
        )
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(sentence_ids))
            sentence_ids[index : index + rng.randrange(2)] = rng.choice(
                [[], ["Unknown"], rng.choice(sequences)[:1]]
            )
        assert match_rules(sentence_ids) == naive_matches(sentence_ids)
