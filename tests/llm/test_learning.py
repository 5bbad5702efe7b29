"""Test that training samples respect a hard size limit and contain the texts with the smallest hashes."""

import pytest
import xxhash

from boxframe.llm.learning import bounded_sample
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import values


@pytest.mark.parametrize("limit", [1, 40])
def test_samples_texts_with_smallest_hashes_per_group(spark, limit):
    texts_by_lang = {
        "en": [generate_text(n, 5) for n in range(2_000)],
        "de": [generate_text(n, 5, "de") for n in range(7)] * 300,
    }
    docs_df = make_documents_df(
        spark,
        [(0, text, lang) for lang in texts_by_lang for text in texts_by_lang[lang]],
    )
    expected = sorted(
        (lang, text)
        for lang in texts_by_lang
        for text in sorted(
            set(texts_by_lang[lang]),
            key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42),
        )[:limit]
    )
    sample_df, size = bounded_sample(docs_df, limit, by="lang")
    assert values(sample_df.distinct(), "lang", "text") == expected and size == len(
        expected
    )
    assert bounded_sample(docs_df, limit)[0].distinct().count() == limit


def test_empty_input_returns_empty_sample(no_docs):
    sample_df, size = bounded_sample(no_docs, 5)
    assert sample_df.isEmpty() and size == 0
