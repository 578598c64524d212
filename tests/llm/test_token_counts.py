"""Test token counts against the ``tokenizers`` and ``tiktoken`` libraries."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from gavel.llm import queries
from gavel.llm.token_counts import PRE_TOKEN_PATTERN, BytePairVocabulary
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def library_counts(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def test_counts_match_reference_on_edge_case_and_random_texts(
    tokenizer_dir, library_counts
):
    rng = random.Random(1)
    fragments = [
        *"aaab  \n\t\x1c\x85\xa0.=0'é日🙂",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|endof",
    ]
    fragments += ["\u1c89", "\U00010940"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [character * length for character in "a=0 \n" for length in range(70)]
    texts += [
        f"a{chr(code)}'s {chr(code)}1"
        for code in range(0, 0x33500, 7)
        if not 0xD800 <= code < 0xE000
    ]
    vocabulary = BytePairVocabulary.load(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert vocabulary.count(pa.array(texts)).tolist() == library_counts(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_rank_file_counts_match_tiktoken(tokenizer_dir, corpus, name):
    path = Path(tokenizer_dir, f"{name}.tiktoken")
    rng = random.Random(2)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, path.read_text().splitlines())
    }
    tokens = [token.decode(errors="replace") for token in ranks]
    texts = [
        *corpus.text,
        *tokens,
        *(text or "" for text in EDGE_CASE_TEXTS),
        "<|endoftext|>",
    ]
    texts += [
        "".join(rng.choices(tokens, k=3)) * rng.randint(1, 4) for _ in range(5000)
    ]
    texts += [character * length for character in "a=0 \n" for length in range(70)]
    tokenizer = tiktoken.Encoding(
        name,
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    expected = [len(tokenizer.encode_ordinary(text)) for text in texts]
    assert (
        BytePairVocabulary.load_ranks(str(path)).count(pa.array(texts)).tolist()
        == expected
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.load(f"{tokenizer_dir}/word_bpe_49k.json")


def test_corpus_token_counts_match_reference(spark, medium_dir, corpus, library_counts):
    reference_rows = zip(corpus.doc_id, corpus.text, library_counts(corpus.text))
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 512)
        for doc_id, text, n_tokens in reference_rows
    ]
    assert_same_rows(queries.token_counts(spark, medium_dir), expected)
