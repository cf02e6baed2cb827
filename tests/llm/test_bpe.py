import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import bpe
from shelfrank.llm.queries import TOKENIZER_FILE, load_vocabulary, token_digests
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_records, sample
from tests.support import rows

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_PATH))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = random.Random(0)
    fragments = [
        *"' '  \n\tstdmaé1٣.-_ \u0085\x1c漢🙂",
        "re",
        "ve",
        "ll",
        "the",
        "aaa",
        "<|endoftext|>",
        "<|end",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(8_000)]
    texts += [
        "a'",
        "s",
        "<|endof",
        "text|>",
        "".join(rng.choices("etaoinsh", k=30_000)),
        "-" * 4_001,
        " " * 3_000,
    ]
    texts += ["a".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000, 3)]))]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded_df = bpe.encode(make_documents_df(spark, records), vocabulary).withColumn(
        "text", bpe.decode("token_ids", vocabulary)
    )
    expected = [
        (doc_id, text or "", encode_token_ids(library, text))
        for doc_id, text in records
    ]
    assert sort_records(
        rows(encoded_df, "doc_id", "text", "token_ids")
    ) == sort_records(expected)


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(vocabulary, library):
    left, right = np.random.default_rng(0).integers(0, 3_000, (2, 20_000))
    right[:3_000] = left[:3_000] = np.arange(3_000)
    concatenated = (
        library.id_to_token(a) + library.id_to_token(b) for a, b in zip(left, right)
    )
    encoded = (
        [token.id for token in library.model.tokenize(word)] for word in concatenated
    )
    expected = [ids == [a, b] for ids, a, b in zip(encoded, left, right)]
    assert vocabulary.compatible(left, right).tolist() == expected
    assert not all(expected)


def test_merges_only_words_with_invalid_candidate_tokenization(spark, vocabulary):
    encoded_df = bpe.encode(
        make_documents_df(spark, [(1, "the cat sat"), (2, "the thntblere cat")]),
        vocabulary,
    )
    assert rows(encoded_df, "doc_id", "n_merged_words") == [(1, 0), (2, 1)]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    id_lists = [
        *np.random.default_rng(1).integers(100, 260, (300, 6)).tolist(),
        [],
        [50256, 99_999, 64],
    ]
    ids_df = spark.createDataFrame(
        [*enumerate([*id_lists, None, [None, -5, 64]])], "number int, ids array<int>"
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert rows(ids_df.select("number", bpe.decode("ids", vocabulary))) == [
        *enumerate(expected)
    ]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert rows(bpe.encode(make_documents_df(spark, []), vocabulary)) == []
    assert rows(bpe.encode(make_documents_df(spark, [(1, None)]), vocabulary)) == [
        (1, [], 0)
    ]
    assert rows(bpe.round_trip(make_documents_df(spark, [(1, None)]), vocabulary)) == [
        (1, [], 0, "", b"")
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(TOKENIZER_PATH.read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary(tmp_path / "other.json")


def test_token_digests_match_reference_tokenizer(spark, shop, library):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids = np.array(encode_token_ids(library, text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert (
        rows(
            token_digests(spark, shop),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
