import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex

from teamscore.llm import licences
from teamscore.llm.calibration import softmax
from teamscore.llm.licence_catalogue import NEGATION_BIGRAMS, GRANT_BIGRAMS
from teamscore.llm.licences import scan_licences, train_licence_model
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

# Texts that do not appear verbatim in the catalogue, mapped to their expected licence family.
UNSEEN_NOTICES = {
    "The code is made available under the MIT license.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and\n"
    '# associated documentation files (the "Software"), to deal in it without restriction': "MIT",
    "This project is released under the Apache 2.0 license.": "Apache",
    "Distributed under a BSD 3-Clause license, see COPYING.": "BSD",
    "This library is licensed under the GNU Lesser General Public License v3 or later.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "THIS PROGRAM IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE.": "GPL",
    "Photos licensed under CC BY-SA 2.0": "CC-BY-SA",
    "Content is licensed under CC BY-NC-ND 4.0 unless noted.": "CC-BY-NC",
    "This article is distributed under the Creative Commons Attribution 4.0 licence.": "CC-BY",
    "© 2031 Made-up Widgets Ltd. All rights reserved.": "proprietary",
    "This work is licensed under the Frobnicator Community License.": "unknown",
    "Released under the Zebra Public Licence, version 9.": "unknown",
    "He teaches at MIT and writes software.": None,
    "An Apache elder spoke about public rights.": None,
    "My license expired, so I took the bus to work.": None,
}

# Complete documents with fictional copyright holders.
HEADERS = {
    "Copyright (c) Widget Corporation. All rights reserved.\nLicensed under the MIT License.": "MIT",
    "// Copyright 2031 The Widget Authors. All rights reserved.\n// Use of this source code is governed by a "
    "BSD-style\n// license that can be found in the LICENSE file.\n\npackage widget": "BSD",
    "Creative Commons Attribution\nNonCommercial 4.0": "CC-BY-NC",
    "Licensed under Creative Commons Attribution\nNonCommercial 4.0": "CC-BY-NC",
    "// SPDX-License-Identifier: GPL-2.0\n#include <widget.h>": "GPL",
    "SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "This work is not licensed under the MIT License.": None,
    "Licensed under the MIT License.\nOne file is released under the Apache License.": "MIT",
}

# The full licence texts that many systems ship, by file name.
FULL_TEXTS_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_FAMILIES = {"CC0": "public-domain", "Artistic": "unknown"}


def reference_scan(model, text):
    """Return the expected licence family and notices by scanning each paragraph in plain Python."""
    notices = []
    votes = Counter()
    templates = licences._build_templates()
    for paragraph_index, tokens in enumerate(
        map(licences._tokenize, regex.split(licences.PARAGRAPH_BREAK_PATTERN, text))
    ):
        ngrams = {
            *tokens,
            *map(" ".join, zip(tokens, tokens[1:])),
        } & model.weights.keys()
        probs = softmax(np.sum([model.bias, *map(model.weights.get, ngrams)], axis=0))
        if not ngrams or probs[0] >= 0.5:
            continue
        predicted = licences.CLASSES[1 + probs[1:].argmax()]
        probability = probs[1:].max()
        similarities = [0]
        for template_ngrams, name_word_count in map(
            dict.values, templates.get(predicted, ())
        ):
            is_heading = (
                name_word_count
                and len(tokens) <= name_word_count + licences.HEADING_WORDS
            )
            if not name_word_count or (
                (is_heading or ngrams & {*GRANT_BIGRAMS})
                and not ngrams & {*NEGATION_BIGRAMS}
            ):
                similarities.append(
                    len(ngrams & {*template_ngrams}) / len(template_ngrams)
                )
        family = (
            predicted
            if probability >= model.min_probability and max(similarities) >= 0.75
            else "unknown"
        )
        votes[family] += probability * (
            3 if votes.keys() <= {"unknown", "proprietary"} else 1
        )
        notices.append(
            (
                paragraph_index,
                predicted,
                pytest.approx(probability),
                pytest.approx(max(similarities)),
                family,
            )
        )
    ranked_families = sorted(
        votes,
        key=lambda family: (
            family == "unknown",
            family == "proprietary",
            -votes[family],
            family,
        ),
    )
    return next(iter(ranked_families), None), notices


def run_licence_scan(spark, model, texts):
    return sorted(scan_licences(documents(spark, enumerate(texts)), model).collect())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_edge_case_texts(),
        (1, "Released under the MIT License."),
        (2, "der Mann mit dem Hut hat 2 Hunde"),
    ]
    return train_licence_model(with_clashing_columns(documents(spark, rows)))


def test_classifies_unseen_notices(spark, model):
    rows = [
        (doc_id, f"{generate_text(30, doc_id)}\n{text}\nKa {generate_text(30, 0)}")
        for doc_id, text in enumerate(UNSEEN_NOTICES)
    ]
    results = sorted(
        scan_licences(documents(spark, rows), model)
        .select("doc_id", "family")
        .collect()
    )
    assert (
        dict(zip(UNSEEN_NOTICES, (family for _, family in results))) == UNSEEN_NOTICES
    )


def test_aggregates_evidence_across_wrapped_lines_and_whole_documents(spark, model):
    assert (
        dict(
            zip(
                HEADERS, (row.family for row in run_licence_scan(spark, model, HEADERS))
            )
        )
        == HEADERS
    )


@pytest.mark.skipif(
    not FULL_TEXTS_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_full_texts_are_not_misclassified_as_licences_they_mention(spark, model):
    files = sorted(FULL_TEXTS_DIR.iterdir())
    results = run_licence_scan(spark, model, [file.read_text() for file in files])
    names = [file.name.partition("-")[0] for file in files]
    assert [row.family for row in results] == [
        FULL_TEXT_FAMILIES.get(name, name) for name in names
    ]


def test_spark_scan_matches_python_reference(spark, model):
    texts = [
        *UNSEEN_NOTICES,
        *HEADERS,
        "\n\n".join(UNSEEN_NOTICES),
        "\n".join(reversed(HEADERS)),
    ]
    actual = [
        (row.family, list(map(tuple, row.notices)))
        for row in run_licence_scan(spark, model, texts)
    ]
    assert actual == [reference_scan(model, text) for text in texts]


def test_family_vote_ties_break_alphabetically(spark):
    def make_one_hot_logits(family):
        return [1000.0 * (name == family) for name in licences.CLASSES]

    confident_model = licences.LicenceModel(
        {"mpl": make_one_hot_logits("MPL"), "gpl": make_one_hot_logits("GPL")},
        make_one_hot_logits(None),
        0.5,
    )
    results = run_licence_scan(
        spark, confident_model, ["MPL.\n" + "GPL.\n" * repeats for repeats in (2, 3)]
    )
    assert [row.family for row in results] == ["MPL", "GPL"]


def test_scans_every_paragraph_of_long_text(spark, model):
    text = (
        "All rights reserved.\n"
        + "Kaki tomo.\n" * 20_000
        + "Licensed under the Apache License, Version 2.0."
    )
    result = scan_licences(documents(spark, [(1, text)]), model).first()
    assert result.families == ["Apache", "proprietary"]
    assert [(notice.paragraph, notice.similarity) for notice in result.notices] == [
        (0, 1.0),
        (20_001, 1.0),
    ]


def test_prediction_without_matching_template_is_unknown(spark, model):
    text = (
        "Permission is hereby granted, free of charge, to any person obtaining a cake."
    )
    [notice] = scan_licences(documents(spark, [(1, text)]), model).first().notices
    assert (notice.predicted, notice.family) == (
        "MIT",
        "unknown",
    ) and notice.similarity < 0.75


def test_edge_case_rows_have_no_licence_and_scan_is_a_native_projection(spark, model):
    scanned_df = scan_licences(
        with_clashing_columns(documents(spark, make_edge_case_texts())), model
    )
    assert [row[1:] for row in scanned_df.collect()] == [(None, [], [])] * len(
        make_edge_case_texts()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", get_physical_plan(scanned_df)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, train_licence_model(empty_df)).count() == 0
