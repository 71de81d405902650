import pytest
from pyspark.ml.feature import IDF

from starsift import schemas
from starsift.operators import features
from starsift.operators.corpus import with_clean_text
from starsift.sources.tables import open_table
from tests.helpers import make_df, records, to_sorted_tuples


def test_hashing_tf_rejects_too_many_buckets():
    with pytest.raises(ValueError, match="buckets"):
        features.make_hashing_tf(features.MAX_BUCKETS + 1)


def _tokenize_reviews(spark, awkward_dir):
    return features.make_tokenizer().transform(
        with_clean_text(open_table(spark, awkward_dir, "reviews"))
    )


def test_known_terms_hash_to_expected_buckets(spark):
    buckets = {
        "": 3372,
        "a": 6467,
        "tea": 3229,
        "good": 6168,
        "great": 750,
        "coffee": 2700,
    }
    assert (
        dict(
            to_sorted_tuples(
                features.with_bucket(
                    make_df(spark, zip(buckets), "term string"), "term"
                )
            )
        )
        == buckets
    )


@pytest.mark.parametrize("words", [["THE", "tea", "tea", "don't", "b"], ["", "a"]])
def test_stop_word_join_matches_inline_filter(spark, awkward_dir, words):
    tokenized = _tokenize_reviews(spark, awkward_dir)
    stop_words = make_df(spark, zip(words), schemas.STOP_WORDS)
    inlined = features.remove_stop_words(tokenized, stop_words)
    joined = features.remove_stop_words(tokenized, stop_words, inline_limit=1)
    assert to_sorted_tuples(joined.select(*inlined.columns)) == to_sorted_tuples(
        inlined
    )
    assert any(row["kept_tokens"] != row["tokens"] for row in records(joined))

    tokens = features.explode_tokens(tokenized, "review_id")
    expected = [
        row
        for row in to_sorted_tuples(tokens)
        if row[-1] not in {word.lower() for word in words}
    ]
    for inline_limit in (1, len(words)):
        assert (
            to_sorted_tuples(
                features.drop_stop_word_rows(tokens, "token", stop_words, inline_limit)
            )
            == expected
        )


def test_compute_idf_matches_spark_ml_idf(spark, awkward_dir):
    documents = with_clean_text(open_table(spark, awkward_dir, "reviews"))
    term_counts = features.count_terms(
        documents, open_table(spark, awkward_dir, "stop_words"), buckets=64
    )
    idf_model = IDF(inputCol="term_counts", outputCol="features").fit(term_counts)
    _, doc_freqs, weights = zip(
        *to_sorted_tuples(features.compute_idf(term_counts, buckets=64))
    )
    assert list(doc_freqs) == idf_model.docFreq
    assert weights == pytest.approx(idf_model.idf.toArray())
