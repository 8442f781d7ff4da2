import re
from fractions import Fraction

import numpy as np
import pytest

from shelfscout.llm import crowds, hyperminhash, linking, minhash, queries
from shelfscout.llm.near_dedup import near_duplicates
from tests.llm.samples import (
    to_multiset,
    documents,
    replace_random_words,
    id_order,
    brute_force_representatives,
    make_edge_case_documents,
    make_random_text,
    make_templated_texts,
)


def shingles(text, shingle_size):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_near_dedup(rows, shingle_size=3, threshold=Fraction(85, 100)):
    sorted_rows = sorted(rows, key=lambda row: id_order(row[0]))
    representatives = brute_force_representatives(
        sorted_rows, lambda row: shingles(row[1], shingle_size), threshold
    )
    return to_multiset(
        (
            r[0],
            len(shingles(r[1], shingle_size)),
            representatives[r][0],
            representatives[r] == r,
        )
        for r in rows
    )


def test_handles_threshold_transitive_matches_and_edge_cases(spark, scattered):
    words = make_random_text(1, 22).split()
    chain_words = make_random_text(2, 200).split()
    rows = [
        *make_edge_case_documents(),
        (1, " ".join(words)),
        (2, "\t".join(words[:19]).upper().replace("É", "é")),
        (3, " ".join(words[4:])),
        *((10 + i, " ".join(chain_words[5 * i : 5 * i + 100])) for i in range(20)),
    ]
    expected = brute_force_near_dedup(rows)
    assert {(2, 17, 1, False), (3, 16, 3, True), (29, 98, 10, False)} <= set(expected)
    assert to_multiset(near_duplicates(documents(spark, rows), 3, 0.85)) == expected


def test_finds_all_matches_in_large_clusters_and_boilerplate(spark):
    original = make_random_text(3, 120)
    boilerplate = make_random_text(4, 100)
    distant_variants = [replace_random_words(original, seed, 5) for seed in range(40)]
    texts = [
        *(replace_random_words(original, seed, seed % 4) for seed in range(100, 160)),
        *distant_variants,
        *(
            replace_random_words(text, seed, 1)
            for seed, text in enumerate(distant_variants[:20], 200)
        ),
        *(
            f"{boilerplate} {make_random_text(300 + seed % 70, 25)} {seed}"
            for seed in range(90)
        ),
    ]
    rows = list(enumerate(texts))
    result_df = near_duplicates(documents(spark, rows), 3, 0.85, block_shingles=2000)
    assert to_multiset(result_df) == brute_force_near_dedup(rows)


def test_splitting_bucket_by_rare_shingles_reduces_cost_and_preserves_matches(
    spark, monkeypatch
):
    original_split, costs = crowds.split_crowds, []

    def split_spy(members_df, *args):
        split_df = original_split(members_df, *args)
        for df in (members_df, split_df):
            costs.append(
                sum(
                    layout.cost
                    for layout in crowds.plan_block_layouts(df, 2560).collect()
                )
            )
        return split_df

    monkeypatch.setattr(crowds, "split_crowds", split_spy)
    rows = [
        (i, text + " etc" * (i % 3))
        for i, text in enumerate(make_templated_texts(700, 100, 7, 9))
    ]
    expected = brute_force_near_dedup(rows)
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 300
    assert (
        to_multiset(
            near_duplicates(documents(spark, rows), 3, 0.85, block_shingles=2560)
        )
        == expected
    )
    assert costs[1] < costs[0] / 4


def test_skips_verification_of_candidates_pruned_by_jaccard_estimate(
    spark, monkeypatch
):
    estimate_count = spark.sparkContext.accumulator(0)
    original_estimate = hyperminhash.estimate_jaccard

    def estimate_spy(sketch, size, other_sketches, other_sizes):
        estimate_count.add(len(other_sketches))
        return original_estimate(sketch, size, other_sketches, other_sizes)

    monkeypatch.setattr(hyperminhash, "estimate_jaccard", estimate_spy)
    monkeypatch.setattr(linking, "spanning_links", None)
    rows = [
        (i, f"{make_random_text(1, 200)} {make_random_text(10 + i, 100)}")
        for i in range(40)
    ]
    assert near_duplicates(documents(spark, rows), 3, 0.85).filter("kept").count() == 40
    assert estimate_count.value > 0


def test_sample_corpus_matches_brute_force(spark, corpus_folder, corpus_rows):
    assert to_multiset(
        queries.near_dedup(spark, corpus_folder)
    ) == brute_force_near_dedup(corpus_rows)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def make_sketch_pairs(union_size, intersection_size, num_pairs):
    hashes = np.random.default_rng(union_size).integers(
        0, 2**64, (num_pairs, union_size), np.uint64
    )
    exclusive_size = (union_size - intersection_size) // 2
    return hyperminhash.compute_sketches(
        hashes[:, : exclusive_size + intersection_size]
    ), hyperminhash.compute_sketches(hashes[:, exclusive_size:])


def test_registers_encode_leading_zeros_and_mantissa():
    bucket = 5
    leading_zeros = 3
    mantissa = 0b1011001110
    min_hash = bucket << 56 | (1 << 10 | mantissa) << (55 - leading_zeros - 10)
    (sketch,) = hyperminhash.compute_sketches(
        [np.array([min_hash, min_hash | 1 << 55], np.uint64)]
    )
    assert np.flatnonzero(sketch).tolist() == [bucket]
    assert divmod(int(sketch[bucket]), 1 << 10) == (leading_zeros + 1, mantissa)


@pytest.mark.parametrize(("union", "common"), [(40, 34), (5000, 2500), (5000, 0)])
def test_jaccard_estimates_are_unbiased(union, common):
    set_size = (union + common) // 2
    estimates = [
        hyperminhash.estimate_jaccard(left, set_size, right[None], np.array([set_size]))
        for left, right in zip(*make_sketch_pairs(union, common, 300))
    ]
    assert np.mean(estimates) == pytest.approx(common / union, abs=0.006)


@pytest.mark.parametrize("union", [7, 20, 200, 2000])
def test_lsh_bands_find_every_pair_at_threshold(union):
    probe_table = minhash.build_probe_table(hyperminhash.BUCKETS)
    packed_keys = (
        minhash.compute_band_keys(
            minhash.densify_signatures(sketches, 0, probe_table), 36, 7
        )
        for sketches in make_sketch_pairs(union, -(-union * 85 // 100), 2000)
    )
    left_keys, right_keys = (
        np.frombuffer(b"".join(keys.to_pylist()), "<u8") for keys in packed_keys
    )
    assert (left_keys == right_keys).reshape(-1, 36).any(axis=1).all()
