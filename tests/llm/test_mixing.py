"""Test that data mixing meets target marginals, samples reproducibly and recovers known topics."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm.mixing import (
    Mixture,
    Target,
    sample_mixture,
    mix_documents,
    mixing_query,
    rake,
)
from moodmill.llm.topics import word_sketch
from moodmill.plans.projection import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, plain_ids, prose, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string, lang string, subject string"


def make_documents_df(spark, rows):
    return with_conflicting_columns(literal_table(spark, rows, SCHEMA))


def shares(sample_df, column, weight_expr):
    token_counts = dict(
        collect_rows(
            sample_df.groupBy(column).agg(
                F.expr(f"sum(n_tokens * double({weight_expr}))")
            )
        )
    )
    return {
        value: n / sum(token_counts.values()) for value, n in token_counts.items() if n
    }


def test_raking_preserves_odds_ratio_and_warns_on_conflicting_targets():
    token_counts = np.array([400, 100, 200, 300])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    cells = token_counts * rake(
        token_counts, levels, [np.array([100, 200]), np.array([150, 150])]
    )
    assert (cells[0] + cells[1], cells[0] + cells[2]) == pytest.approx(
        (100, 150), rel=1e-5
    )
    assert cells[0] * cells[3] / (cells[1] * cells[2]) == pytest.approx(6)
    with pytest.warns(UserWarning, match="conflicting"):
        probabilities = rake(
            token_counts, [levels[0]] * 2, [np.array([100, 200]), np.array([200, 100])]
        )
    assert probabilities == pytest.approx([0.2, 0.2, 0.4, 0.4])


def test_sample_meets_all_marginals_regardless_of_partitioning(spark):
    rng, rows = random.Random(0), []
    for n in range(8000):
        source = rng.choices(["web", "books", "spam", None], [6, 3, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        subject = rng.choices(["law", "art"], [1, 3 if lang == "en" else 1])[0]
        rows.append((n, prose(rng.randint(1, 20), n), source, lang, subject))
    target_shares = {
        "source": {"web": 0.4, "books": 0.6},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"law": 0.6, "art": 0.4},
    }
    mixture = Mixture(
        *map(Target, target_shares.values()), token_share=0.3, topic_column="subject"
    )
    documents_df = make_documents_df(spark, rows)
    sample_df = sample_mixture(documents_df, mixture)
    for column, target in target_shares.items():
        assert shares(sample_df, column, "probability") == pytest.approx(
            target, abs=1e-4
        )
        assert shares(sample_df, column, "kept") == pytest.approx(target, abs=0.03)
    assert sample_df.agg(F.max("probability")).first()[0] == 1
    mixed_df = mix_documents(documents_df.repartition(7), mixture)
    assert mixed_df.dtypes == documents_df.dtypes
    assert_rows(
        mixed_df.select("doc_id"), collect_rows(sample_df.where("kept"), "doc_id")
    )


def test_source_smaller_than_its_target_is_fully_sampled(spark):
    rows = [
        (n, "word", "rare" if n < 10 else "common", "en", "any") for n in range(100)
    ]
    mixture = Mixture(
        source=Target(exponent=0), token_share=0.55, topic_column="subject"
    )
    sample_df = sample_mixture(make_documents_df(spark, rows), mixture)
    assert_rows(
        sample_df.select("source", "probability").distinct(),
        [("rare", 1.0), ("common", 0.5)],
    )


@pytest.mark.parametrize(
    ("column", "exponent"), [("source", 0.5), ("lang", 0.7), ("topic", 0.7)]
)
def test_each_long_tail_value_gets_its_own_target_share(spark, column, exponent):
    sizes = {"hot": 225, None: 1} | {f"small{n}": 1 + n % 2 for n in range(300)}
    rows = [
        (
            n,
            "word",
            *(
                value if name == column else "any"
                for name in ("source", "lang", "topic")
            ),
        )
        for n, value in enumerate(Counter(sizes).elements())
    ]
    mixture = Mixture(token_share=0.5, topic_column="subject")
    sample_df = sample_mixture(make_documents_df(spark, rows), mixture)
    total = sum(size**exponent for size in sizes.values())
    expected = {value: size**exponent / total for value, size in sizes.items()}
    actual = shares(sample_df, column, "probability")
    assert actual["hot"] == pytest.approx(expected["hot"])
    assert actual == pytest.approx(expected)


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    source_sizes = {"hot": 200, None: 40, "rare": 1}
    cell_sizes = {
        (source, lang, subject): size
        + 3 * ((source, lang, subject) == ("hot", "en", "law"))
        for source, size in source_sizes.items()
        for lang in ("en", None)
        for subject in ("law", "art", None)
    }
    documents_df = make_documents_df(
        spark,
        [(n, "word", *cell) for n, cell in enumerate(Counter(cell_sizes).elements())],
    )
    targets = Target(exponent=0), Target(exponent=0.7), Target({"law": 1}, others=1)
    mixture = Mixture(*targets, token_share=0.1, topic_column="subject")
    in_memory_rows = collect_rows(sample_mixture(documents_df, mixture).drop("row_key"))
    monkeypatch.setattr("moodmill.llm.mixing.MAX_CELLS_IN_MEMORY", 0)
    monkeypatch.delattr("moodmill.llm.mixing.rake")
    assert_rows(sample_mixture(documents_df, mixture).drop("row_key"), in_memory_rows)


def test_topics_cluster_by_subject_not_language(spark):
    stop_words = {
        "en": "the and of to in is it that",
        "de": "der die das und ist von zu mit",
    }
    subjects = {"law": "tort writ jury plea", "art": "opera fresco sonata tempera"}
    rng = random.Random(1)
    rows = [
        (
            n,
            " ".join([stop_words[lang], *rng.choices(subjects[subject].split(), k=6)]),
            "s",
            lang,
            "",
        )
        for n, (lang, subject) in enumerate(
            [(a, b) for a in stop_words for b in subjects] * 50
        )
    ]
    sample_df = sample_mixture(make_documents_df(spark, rows), Mixture(n_topics=2))
    pair_counts = Counter(
        (n % 2, topic) for n, topic in collect_rows(sample_df, "doc_id", "topic")
    )
    assert (
        sorted(pair_counts.values()) == [100, 100]
        and len({topic for _, topic in pair_counts}) == 2
    )


def make_ambiguous_documents_df(spark):
    rng = random.Random(2)
    vocabulary = [a + b for a in "bcdfg" for b in ("an", "el", "or", "us")]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=12)), "s", "en", "") for n in range(300)
    ]
    return make_documents_df(spark, rows).coalesce(2)


def test_assigns_each_document_to_nearest_topic_centroid(spark, monkeypatch):
    monkeypatch.setattr("moodmill.llm.topics._START_ROWS", 50, raising=False)
    documents_df = make_ambiguous_documents_df(spark)
    topic_by_doc_id = dict(
        collect_rows(
            sample_mixture(documents_df, Mixture(n_topics=3)), "doc_id", "topic"
        )
    )
    sketches = documents_df.select("doc_id", word_sketch(F.col("text"))).collect()
    vectors = np.array(
        [np.frombuffer(sketch, np.int8) for _, sketch in sketches], float
    )
    vectors -= np.rint(vectors.mean(axis=0))
    topics = np.array([int(topic_by_doc_id[doc_id]) for doc_id, _ in sketches])
    centroids = np.eye(3)[topics].T @ vectors
    nearest = (
        vectors @ centroids.T / np.linalg.norm(centroids, axis=1).clip(1)
    ).argmax(axis=1)
    assert np.count_nonzero(nearest != topics) == 0 and len(set(topics)) > 1


def test_warns_when_topic_clustering_does_not_converge(spark):
    with pytest.warns(UserWarning, match="topics still move"):
        sample_mixture(make_ambiguous_documents_df(spark), Mixture(max_topic_steps=1))


def test_full_token_share_counts_tokens_and_keeps_all_edge_case_rows(spark):
    documents_df = make_documents_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    )
    sample_df = sample_mixture(documents_df, Mixture(token_share=1)).select(
        "doc_id", "n_tokens", "kept"
    )
    assert_rows(
        sample_df, [(n, len(plain_ids(text)) + 1, True) for n, text in EDGE_CASE_ROWS]
    )


def test_smooths_language_distribution_of_sample_documents(spark, sample_dir):
    sample_df = mixing_query(spark, sample_dir)
    smoothed_weights = {
        lang: share**0.7 for lang, share in shares(sample_df, "lang", "1").items()
    }
    expected = {
        lang: weight / sum(smoothed_weights.values())
        for lang, weight in smoothed_weights.items()
    }
    assert shares(sample_df, "lang", "probability") == pytest.approx(expected, abs=1e-4)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert mix_documents(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        Target({"web": -1})
    with pytest.raises(ValueError, match="token_share"):
        Mixture(token_share=2)
