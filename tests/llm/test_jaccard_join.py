"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import pytest

from moodmill.llm.corpus import read_corpus_table
from moodmill.llm.jaccard import pivots, regions
from moodmill.llm.jaccard.components import connected_components
from moodmill.llm.jaccard.join import (
    drop_near_duplicates,
    jaccard_join,
    jaccard_join_query,
)
from moodmill.llm.jaccard.shingles import Similarity, find_shared_shingles
from moodmill.plans.projection import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, prose

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text: str | None, n: int) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER_CASE))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def find_similar_pairs(
    sets: dict[int, set], threshold_percent: int
) -> list[tuple[int, int]]:
    def is_similar(a: set, b: set) -> bool:
        if (
            not a
            or not b
            or 100 * min(len(a), len(b)) < threshold_percent * max(len(a), len(b))
        ):
            return False
        overlap = len(a & b)
        return 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)

    return [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_jaccard_join(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    sets = {doc_id: extract_shingles(text, similarity.words) for doc_id, text in rows}
    pairs = find_similar_pairs(sets, similarity.percent)
    roots = find_connected_components(list(sets), pairs)
    return [(n, len(sets[n]), roots[n], sum(n in pair for pair in pairs)) for n in sets]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["um", "ah", "oh"])
    return " ".join(words)


def fill_template(template: str, variant_id: int, n_unique_words: int) -> str:
    """Append words unique to ``variant_id`` to the template."""
    return " ".join(
        [template, *(f"answer{variant_id}.{n}" for n in range(n_unique_words))]
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near and exact duplicates, overlapping excerpts, shared passages and edge cases."""
    rng = random.Random(0)
    source_words = prose(400, 2).split()
    passage = prose(90, 3)
    texts = [
        apply_random_edits(prose(150, 4), rng.randint(0, 4), rng) for _ in range(120)
    ]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{passage} {prose(rng.randint(1, 25), seed)}" for seed in range(100, 160)
    ]
    texts += [fill_template(prose(70, 5), n % 50, n % 50 % 13) for n in range(70)]
    texts += [fill_template(prose(60, 6), n, 8 + n % 2) for n in range(6)]
    texts += [
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 500, rng),
        "ONE",
        "two words",
        "École",
        "école",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    "similarity, tile_load",
    [
        (Similarity(), regions.TILE_LOAD),
        (Similarity(4, 85), 9_000),
        (Similarity(1, 30), 40_000),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, tile_load
):
    monkeypatch.setattr(regions, "TILE_LOAD", tile_load)
    joined_df = jaccard_join(
        make_documents_df(spark, make_near_duplicate_rows()), similarity
    )
    assert_rows(
        joined_df.select(*COLUMNS),
        brute_force_jaccard_join(make_near_duplicate_rows(), similarity),
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    joined_df = jaccard_join_query(spark, sample_dir).select(*COLUMNS)
    assert_rows(joined_df, brute_force_jaccard_join(rows, Similarity(4, 85)))


def test_recursive_pivot_partitioning_preserves_all_links(spark, monkeypatch):
    sliding_windows = {n: set(range(n, n + 40)) for n in range(1_200)}
    sets_df = literal_table(
        spark,
        [(n, 1, 40, sorted(shingles)) for n, shingles in sliding_windows.items()],
        "set_id bigint, n_copies bigint, size bigint, shingles array<bigint>",
    )
    members_df = sets_df.selectExpr(
        "'all' region", "set_id", "size", "1D distance", "true is_home"
    )
    divide_calls, original_divide = [], pivots.divide
    monkeypatch.setattr(
        pivots, "divide", lambda *args: divide_calls.append(1) or original_divide(*args)
    )
    monkeypatch.setattr(pivots, "PIVOTS_PER_DIVISION", 100)
    monkeypatch.setattr(regions, "TILE_LOAD", 8_000)
    similarity = Similarity(1, 90)
    actual = collect_rows(
        regions.join_regions(
            members_df, sets_df, find_shared_shingles(sets_df, similarity), similarity
        )
    )
    pairs = find_similar_pairs(sliding_windows, 90)
    assert len(divide_calls) > 1
    assert sum(n_links for _, n_links, _ in actual) == 2 * len(pairs)
    assert set(
        find_connected_components(
            list(sliding_windows), sorted((n, a) for n, _, a in actual)
        ).values()
    ) == {0}


def test_fully_connected_cluster_skips_pairwise_comparison(spark, monkeypatch):
    text = " ".join(f"w{n}" for n in range(130))
    rows = [(n, text.replace(f" w{n % 120 + 4} ", f" edit{n} ")) for n in range(2000)]
    tile_dfs = []
    original_tile_links = regions._tile_links
    monkeypatch.setattr(
        regions,
        "_tile_links",
        lambda *args: tile_dfs.append(args[0]) or original_tile_links(*args),
    )
    joined_df = jaccard_join(make_documents_df(spark, rows), Similarity(4, 85))
    assert_rows(joined_df.select(*COLUMNS), [(n, 127, 0, 1999) for n in range(2000)])
    assert [df.count() for df in tile_dfs] == [0]


def test_templated_documents_are_compared_once_per_size(spark, monkeypatch):
    template = " ".join(f"w{n}" for n in range(103))
    rows = [(n, fill_template(template, n, 1 + n % 20)) for n in range(4000)]
    tile_dfs = []
    original_tile_links = regions._tile_links
    monkeypatch.setattr(
        regions,
        "_tile_links",
        lambda *args: tile_dfs.append(args[0]) or original_tile_links(*args),
    )
    joined_df = jaccard_join(make_documents_df(spark, rows), Similarity(4, 85))

    def make_expected_row(doc_id: int, n_unique_words: int) -> tuple:
        """Build the expected row. Two documents match if their suffixes total at most 17 words."""
        n_links = 200 * max(17 - n_unique_words, 0) - (2 * n_unique_words <= 17)
        return doc_id, 100 + n_unique_words, 0 if n_links else doc_id, n_links

    assert_rows(
        joined_df.select(*COLUMNS),
        [make_expected_row(n, 1 + n % 20) for n in range(4000)],
    )
    assert tile_dfs[0].count() <= 2 * 20


def test_dedup_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    words = [f"w{n}" for n in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(subset) for subset in (words, words[:17], words[4:])
    )
    rows = [
        (7, full_text),
        (7, full_text),
        (None, at_threshold),
        (3, below_threshold),
        (3, "unrelated"),
        (1, None),
    ]
    documents_df = make_documents_df(spark, [*rows, (1, None)])
    similarity = Similarity(1, 85)
    deduplicated_df = drop_near_duplicates(documents_df, similarity)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (7, full_text),
        (3, below_threshold),
        (3, "unrelated"),
        (1, None),
        (1, None),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
    ]
    roots = find_connected_components([*path_nodes, *range(500, 600), 999], edges)
    components_df = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percentage"):
        Similarity(percent=0)
