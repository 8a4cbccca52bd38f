import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm.arrays import iter_chunks
from hearthcast.llm.words import BARE_WORD_PATTERN, WORD_PATTERN, Words
from tests.llm.corpus import tokenize_words

TEXTS_STRATEGY = st.lists(
    st.text("aaaaabA .\n\x00é \U0001f600", max_size=60), max_size=5
)


@settings(deadline=None)
@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [(WORD_PATTERN, False), (WORD_PATTERN, True), (BARE_WORD_PATTERN, True)]
    ),
    st.integers(1, 4),
)
def test_words_match_regex_and_only_equal_ngrams_share_a_hash(
    texts, tokenizer_args, ngram_size
):
    words = Words([text.encode() for text in texts], *tokenizer_args)
    expected = [tokenize_words(text, *tokenizer_args) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.spelling(np.arange(len(words))).to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]

    ngrams = [
        tuple(doc_words[start : start + ngram_size])
        for doc_words in expected
        for start in range(len(doc_words) - ngram_size + 1)
    ]
    hashes = words.ngrams(ngram_size)[1].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_chunking_preserves_rows_without_splitting_texts():
    texts = ["abc", None, "", "x" * 50, "de", "fgh", "ijklmn"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch[:0]], n_bytes=5)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3
