import textwrap

import numpy as np
import pytest
import regex

from labelloom.llm.license_templates import TEMPLATES
from labelloom.llm.licenses import (
    NEGATION_PATTERN,
    TrainingSettings,
    fit_license_model,
    scan_licenses,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

# Synthetic license notices that do not appear in the templates.
NOTICES = {
    "This project is released under the MIT licence, see COPYING.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The toolkit is licensed under the GNU Lesser General Public License v2.1": "LGPL",
    "Our server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    '// Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Photos licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Maps licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Data licensed under CC BY 4.0": "CC-BY",
    "Copyright 2031 Example Ltd. ALL!! RIGHTS!! RESERVED!!": "proprietary",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Hereby this work is dedicated to the public domain worldwide.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "He renewed the license for the boat under the new rules.",
    "The general public has the right to read all of this work.",
    "Licensed under the Example Corporation Evaluation Agreement.",
    "A table was reserved for all of the rights holders.",
    "Sie ist mit der Version 2.0 zufrieden.",
]

# More synthetic notices, phrased as on real projects and websites. None is a template or generated from a sentence frame.
NOTICE_VARIANTS = {
    "MIT": [
        "The MIT License (MIT)",
        "Open source under the MIT licence.",
        "widgetlib is MIT-licensed.",
        "@license MIT",
        "Available as open source under the terms of the MIT License.",
        "Code and docs: MIT License, 2031",
    ],
    "BSD": [
        "Distributed under the BSD license.",
        "This module carries a 3-clause BSD licence.",
        "Shipped under the simplified BSD License",
        "license = 'BSD-2-Clause'",
        "The parser is BSD-licensed, see COPYING.",
    ],
    "ISC": [
        "Offered to you under the ISC license",
        '"license": "ISC",',
        "ISC License (ISCL)",
    ],
    "Apache": [
        "This code is distributed under the Apache License 2.0",
        "Samples are Apache 2.0 licensed.",
        "Apache License, Version 2.0, January 2004",
        "Model weights come under the Apache-2.0 license.",
        "The foundation licenses this file to you under the Apache License, Version 2.0",
    ],
    "MPL": [
        "Covered by MPL 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ],
    "GPL": [
        "Licensed under GPLv3.",
        "Free software under the GNU GPL, version 2 or later.",
        "This theme inherits the GPL-2.0 license.",
        "See the GNU General Public License for more details.",
        "License GPLv3+: GNU GPL version 3 or later",
        "Redistributable under the terms of the GPL.",
    ],
    "LGPL": [
        "The bindings are LGPL-2.1 licensed.",
        "Available under LGPLv3.",
        "See the GNU Lesser General Public License for more details.",
        "Falls under the GNU Library General Public License, version 2.",
    ],
    "AGPL": [
        "The server is AGPLv3 software.",
        "Offered under AGPL-3.0-only.",
        "Terms: GNU Affero GPL version 3",
    ],
    "CC-BY": [
        "Photo: J. Doe / CC BY 2.0",
        "Shared under a Creative Commons Attribution 3.0 Unported licence.",
        "The dataset is published under CC-BY-4.0.",
        "Reuse is allowed under the Creative Commons Attribution License (CC BY).",
    ],
    "CC-BY-SA": [
        "Content is available under CC BY-SA 3.0 unless otherwise noted.",
        "User contributions licensed under cc by-sa.",
        "Maps come under the Creative Commons Attribution-Share Alike 2.5 Generic license.",
    ],
    "CC-BY-ND": [
        "Republish this under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivs 3.0 applies here.",
    ],
    "CC-BY-NC": [
        "Music by the band, CC BY-NC-SA 3.0",
        "An open access chapter under the CC BY-NC-ND license.",
        "These notes use a Creative Commons Attribution-NonCommercial 2.5 License.",
    ],
    "public-domain": [
        "The author has placed this code in the public domain.",
        "Icons released under CC0.",
        "Offered under The Unlicense.",
    ],
    "proprietary": [
        "(c) 2031 Example Inc., all rights reserved",
        "This file is proprietary and confidential.",
    ],
}
UNLISTED_OR_NEGATED_NOTICES = [
    "Licensed under the Educational Community License, Version 2.0.",
    "SPDX-License-Identifier: BSL-1.0",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Server Side Public License.",
    "Contains information licensed under the Open Government Licence v3.0.",
    "This project is not licensed under the MIT License.",
    "The fonts are no longer distributed under the GNU General Public License, version 2.0 or later.",
    "These photos aren't covered by CC BY-SA 4.0.",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"the {prose(seed, 20)} of a {prose(-seed, 9)} is\nand {prose(seed, 5)} to"
        for seed in range(300)
    ]
    return fit_license_model(documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])))


def test_classifies_unseen_notices_and_labels_other_text_unknown(spark, model):
    paragraphs = [*NOTICES, *NON_LICENSE_TEXTS]
    texts = [
        f"{prose(1, 80)}\n\n{paragraph}\n{prose(2, 30)}" for paragraph in paragraphs
    ]
    results = collect_by_id(scan_licenses(documents(spark, enumerate(texts)), model))
    assert [results[i].license for i in range(len(texts))] == [
        NOTICES.get(text, "unknown") for text in paragraphs
    ]
    assert all(results[i].findings[0].paragraph == 1 for i in range(len(NOTICES)))
    assert all(
        0.5 < results[i].findings[0].probability <= 1 for i in range(len(NOTICES))
    )


@pytest.mark.parametrize(
    "width, mark, line_end",
    [(30, "", "\n"), (40, "# ", "\n"), (72, " * ", "\r\n"), (132, "", "\n")],
)
def test_hard_wrapped_notices_match_only_expected_family(
    spark, model, width, mark, line_end
):
    families = {text: [family] for family, texts in TEMPLATES.items() for text in texts}
    families |= {text: [family] for text, family in NOTICES.items()} | dict.fromkeys(
        NON_LICENSE_TEXTS, []
    )
    blocks = [
        [prose(1, 5), "", *textwrap.wrap(text, width), "", prose(2, 5)]
        for text in families
    ]
    texts = [line_end.join(mark + line for line in block) for block in blocks]
    results = collect_by_id(scan_licenses(documents(spark, enumerate(texts)), model))
    assert {text: results[i].licenses for i, text in enumerate(families)} == families


def test_detects_notice_variants_and_ignores_unlisted_or_negated_licenses(spark, model):
    families = {
        text: [family] for family, texts in NOTICE_VARIANTS.items() for text in texts
    }
    results = scan_licenses(
        documents(spark, enumerate([*families, *UNLISTED_OR_NEGATED_NOTICES])), model
    ).collect()
    misclassified = {
        text: row.findings
        for text, row in zip(families, results)
        if row.licenses != families[text]
    }
    assert len(families) >= 50 and len(misclassified) <= 0.1 * len(
        families
    ), misclassified
    assert [row.licenses for row in results[len(families) :]] == [[]] * len(
        UNLISTED_OR_NEGATED_NOTICES
    )


def test_findings_are_independent_of_wrap_width(spark, model):
    notices = [
        *TEMPLATES["MIT"],
        *TEMPLATES["MPL"],
        "It is not released under the GPL but under the MIT License.",
    ]
    texts = [
        textwrap.fill(f"{prose(1, 17)} {text}", width)
        for text in notices
        for width in (15, 72, 132, 500)
    ]
    results = [
        row[1:]
        for row in scan_licenses(documents(spark, enumerate(texts)), model).collect()
    ]
    assert results[::4] == results[1::4] == results[2::4] == results[3::4]
    assert [licenses for _, licenses, _ in results[::4]] == [["MIT"]] * 4 + [
        ["MPL"]
    ] * 3 + [["MIT"]]


def test_scan_matches_python_reference(spark, model):
    texts = [
        *NOTICES,
        *NON_LICENSE_TEXTS,
        *UNLISTED_OR_NEGATED_NOTICES,
        *(text for variants in NOTICE_VARIANTS.values() for text in variants),
    ]
    for text, row in zip(
        texts, scan_licenses(documents(spark, enumerate(texts)), model).collect()
    ):
        words = regex.findall(
            r"\p{L}+|[0-9]+",
            regex.sub(NEGATION_PATTERN, " ", text.lower()).replace(
                "licence", "license"
            ),
        )
        ngrams = {*words, *map(" ".join, zip(words, words[1:]))}
        logits = model.bias + np.isin(model.grams, list(ngrams)) @ np.array(
            model.weights
        )
        assert bool(row.findings) == bool(top_class := logits.argmax())
        if top_class:
            similarity = max(
                sum(template[ngram] for ngram in ngrams & template.keys())
                for template in model.templates[top_class]
            )
            expected = (
                1 / (1 + np.exp(logits[0] - logits[top_class])),
                similarity,
                similarity >= 0.7,
            )
            assert row.findings[0] == pytest.approx(
                (0, model.classes[top_class], *expected)
            )


def test_detects_all_notices_on_adjacent_lines(spark, model):
    footer = "Home\nMaps licensed under CC BY-SA 4.0\nAll rights reserved\nContact"
    header = (
        "// Copyright 2031 Example Ltd. All rights reserved.\n"
        "// Use of this source code is governed by a BSD-style\n"
        "// license that can be found beside it.\n"
    )
    results = collect_by_id(
        scan_licenses(documents(spark, enumerate([footer, header])), model)
    )
    assert [results[0].licenses, results[1].licenses] == [
        ["CC-BY-SA", "proprietary"],
        ["BSD", "proprietary"],
    ]


def test_unconfirmed_prediction_is_reported_without_assigning_license(spark, model):
    (row,) = scan_licenses(
        documents(spark, [(1, "Released under the Apache terms, as is")]), model
    ).collect()
    assert (row.license, row.licenses) == ("unknown", [])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("Apache", False)
    ]


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark, model):
    long_text = "\n".join(
        [prose(3, 50)] * 4000
        + ["All rights reserved.", "Released under the MIT License."] * 2
    )
    results = scan_licenses(
        documents(spark, [(None, long_text), *((1, text) for text in EDGE_CASE_TEXTS)]),
        model,
    ).collect()
    assert (
        results[0].licenses == ["MIT", "proprietary"] and len(results[0].findings) == 4
    )
    assert results[1:] == [(1, "unknown", [], [])] * len(EDGE_CASE_TEXTS)


def test_fits_model_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        scan_licenses(
            empty_df,
            fit_license_model(empty_df, settings=TrainingSettings(iterations=2)),
        ).collect()
        == []
    )
