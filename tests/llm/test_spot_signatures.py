import random
import re

import pytest
from pyspark.sql.functions import lit

from stockweave.llm.spot_signatures import (
    SpotSignatureConfig,
    find_originals,
    jaccard_similarity,
    spot_signatures,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    apply_random_edits,
    random_words,
    with_extra_columns,
)


def expected_signatures(text, config):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_words = [word for word in words if word not in config.anchors]

    def build_signatures(is_anchor):
        signatures, content_offset = set(), 0
        for word in words:
            content_offset += word not in config.anchors
            if is_anchor(word) and (chain := build_chain(content_offset)):
                signatures.add((word, *chain))
        return signatures

    def build_chain(start):
        window = content_words[start : start + config.chain_length * config.distance]
        return window[config.distance - 1 :: config.distance]

    leading_signature = ("", *build_chain(0)) if build_chain(0) else text or ""
    return {leading_signature} | (
        build_signatures(lambda w: w in config.anchors)
        or build_signatures(lambda w: w not in config.anchors)
    )


@pytest.mark.parametrize(
    ("similarity", "spots"),
    [
        (0.8, SpotSignatureConfig(("w1", "w2", "w3"))),
        (0.5, SpotSignatureConfig(("w1", "w5"), 3, 2)),
    ],
)
def test_originals_match_brute_force(cluster, similarity, spots):
    rng = random.Random(0)
    originals = [random_words(rng, length) for length in (2, 10, 30, 60, 60, 150)]
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randrange(9)))
        for words in rng.choices(originals, k=200)
    ]
    texts += [
        None,
        "",
        "?!",
        "w1 W2",
        "Élan, vital",
        "élan VITAL",
        LONG_TEXT,
        LONG_TEXT + " more",
    ]
    signature_sets = [expected_signatures(text, spots) for text in texts]
    expected = [
        (
            doc_id,
            len(signatures),
            next(
                other_id
                for other_id, other in enumerate(signature_sets)
                if len(signatures & other) / len(signatures | other) >= similarity
            ),
        )
        for doc_id, signatures in enumerate(signature_sets)
    ]
    docs = make_documents(cluster, enumerate(texts))
    assert collect_sorted_rows(find_originals(docs, similarity, spots)) == expected


def test_ignores_boilerplate_and_prunes_pairs_by_length(spark):
    article = "Storm warning: the river rose over its banks and flooded a valley farm"
    article_sigs, with_menu_sigs, headline_sigs = (
        spot_signatures(lit(text))
        for text in (article, f"{article} | Home | Login", "Storm warning")
    )
    similarities = (
        jaccard_similarity(article_sigs, with_menu_sigs, 0.8),
        jaccard_similarity(article_sigs, headline_sigs),
        jaccard_similarity(article_sigs, headline_sigs, 0.8),
    )
    assert tuple(spark.range(1).select(*similarities).first()) == (1.0, 0.2, 0.0)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, "the cat sat"),
        (None, "lost"),
        (7, "The cat sat."),
        (7, "The cat sat."),
    ]
    docs = with_extra_columns(make_documents(spark, rows), "set", "size", "signatures")
    assert collect_sorted_rows(find_originals(docs)) == [
        (None, 1, None),
        (None, 2, 7),
        (7, 2, 7),
        (7, 2, 7),
    ]
    assert collect_sorted_rows(find_originals(docs.limit(0))) == []
