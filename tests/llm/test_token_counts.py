import random
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from stockweave.llm.corpus import read_documents, resolve_tokenizer_path
from stockweave.llm.queries import token_counts
from stockweave.llm.token_counts import WORD_START, count_tokens, load_piece_scores
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents, split, with_extra_columns

SCORES = {
    WORD_START: -2,
    "a": -2,
    "b": -2,
    "ab": -4,
    "ba": -3,
    "aab": -7,
    "bé": -1,
    "▁abab": -9,
}


@cache
def enumerate_segmentations(text):
    """Return the set of (cost, token count) pairs over all segmentations of ``text``."""
    if not text:
        return {(0, 0)}
    prefixes = [
        (len(piece), -score, 1)
        for piece, score in SCORES.items()
        if text.startswith(piece)
    ]
    prefixes += [(1, 19, len(text[0].encode()))] * (text[0] not in SCORES)
    return {
        (c + cost, n + count)
        for size, c, n in prefixes
        for cost, count in enumerate_segmentations(text[size:])
    }


def test_counts_match_brute_force_segmentation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbbé\U0001f600 \n", k=rng.randrange(40)))
        for _ in range(400)
    ]
    result = collect_sorted_rows(
        count_tokens(make_documents(spark, enumerate(texts)), SCORES)
    )
    expected = [
        sum(min(enumerate_segmentations(WORD_START + word))[1] for word in split(t))
        for t in texts
    ]
    assert [row[2] for row in result] == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "ab"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "ba" * 50_000),
        (5, "a " * 90_000),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows + rows[-1:]), "n_tokens", "word"
    )
    counts_df = count_tokens(docs, SCORES)
    assert counts_df.columns == docs.columns
    assert [row[2] for row in collect_sorted_rows(counts_df)] == [
        2,
        0,
        0,
        0,
        50_001,
        180_000,
        180_000,
    ]
    assert collect_sorted_rows(count_tokens(docs.limit(0), SCORES)) == []


def test_sample_counts_agree_with_reference_tokenizers(spark, sample):
    data_dir = sample("sf0.001")
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_documents(spark, data_dir), "doc_id", "text"
        )
    ]
    counts = [count for _, count in collect_sorted_rows(token_counts(spark, data_dir))]
    unigram = Unigram(
        [("<unk>", 0.0), *load_piece_scores(model_path).items()], 0, False
    )
    assert counts == [
        sum(len(unigram.tokenize(WORD_START + w)) for w in split(t)) for t in texts
    ]
    bpe_token_count = sum(
        map(len, SentencePieceProcessor(model_file=model_path).encode(texts))
    )
    assert 0.93 < sum(counts) / bpe_token_count < 1.03
