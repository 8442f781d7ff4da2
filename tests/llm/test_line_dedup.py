import random
from collections import Counter, defaultdict
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscout.llm import queries
from shelfscout.llm.line_dedup import LineMatchConfig, deduplicate_lines
from tests.llm.samples import (
    to_multiset,
    documents,
    replace_random_words,
    id_order,
    brute_force_representatives,
    make_edge_case_documents,
    make_random_text,
)


def trim_line(line):
    return line.strip(" \t\r\f\v")


def shingles(line):
    line = trim_line(line).lower()
    return {line[i : i + 7] for i in range(max(len(line) - 6, 1))} - {""}


def brute_force_line_dedup(rows):
    def split_lines(row):
        return [
            (row, line_number, line)
            for line_number, line in enumerate((row[1] or "").split("\n"))
        ]

    ordered_lines = [
        line
        for row in sorted(rows, key=lambda r: id_order(r[0]))
        for line in split_lines(row)
    ]
    representatives = brute_force_representatives(
        ordered_lines, lambda line: shingles(line[2]), Fraction(4, 5)
    )
    for row in rows:
        retained_lines = [
            line[2] for line in split_lines(row) if representatives[line] == line
        ]
        nonblank_count = sum(bool(trim_line(line[2])) for line in split_lines(row))
        yield row[0], nonblank_count, len(split_lines(row)) - len(
            retained_lines
        ), "\n".join(retained_lines)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.text("abAİ語", max_size=12), min_size=4, max_size=4), st.integers(1, 7)
)
def test_overlap_matches_full_shingle_sets(parts, shingle_size):
    prefix, left_middle, right_middle, suffix = parts
    lines = prefix + left_middle + suffix, prefix + right_middle + suffix
    config = LineMatchConfig(shingle_size)
    left, right = map(config.shingles, lines)
    assert config.overlap(*lines) == (len(left & right), len(left | right))


def test_keeps_first_occurrence_of_near_duplicate_lines(spark, scattered):
    footer = make_random_text(1, 12)
    sentence = make_random_text(2, 40)
    rows = [
        *make_edge_case_documents(),
        *(
            (i, f"{make_random_text(10 + i, 9)}\n\n  {footer} {i}\r\n")
            for i in range(1, 25)
        ),
        (
            30,
            f"{sentence}\nok\n{replace_random_words(sentence, 1, 1).upper()}\nOK\nok!",
        ),
        (31, replace_random_words(sentence, 2, 12)),
    ]
    expected = to_multiset(brute_force_line_dedup(rows))
    assert (30, 5, 2, f"{sentence}\nok\nok!") in expected
    assert to_multiset(deduplicate_lines(documents(spark, rows))) == expected


def test_splitting_oversized_bucket_preserves_all_matches(spark):
    line = make_random_text(3, 60)
    distant_variants = [replace_random_words(line, seed, 5) for seed in range(40)]
    variants = [
        *(replace_random_words(line, seed, seed % 2) for seed in range(100, 180)),
        *distant_variants,
        *(f"{text}!" for text in distant_variants[:20]),
    ]
    rows = list(enumerate(variants))
    result_df = deduplicate_lines(
        documents(spark, rows), LineMatchConfig(miss_rate=1e-6, block_shingles=2000)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_line_dedup(rows))


def test_sample_corpus_keeps_each_line_at_most_once(spark, corpus_folder, corpus_rows):
    def extract_lines(texts):
        normalized = (
            trim_line(line).lower() for text in texts for line in text.split("\n")
        )
        return [line for line in normalized if line]

    result_rows = queries.line_dedup(spark, corpus_folder).collect()
    before = extract_lines(text for _, text in corpus_rows)
    after = extract_lines(row.text for row in result_rows)
    assert len(result_rows) == len(corpus_rows)
    assert (
        len(after)
        == len(set(after))
        == len(before) - sum(row.n_removed for row in result_rows)
    )
    assert 0.9 * len(set(before)) < len(after) < len(set(before))


def test_sample_corpus_agrees_with_exact_similarity_search(
    spark, corpus_folder, corpus_rows
):
    all_lines = [
        (doc_id, line)
        for doc_id, text in sorted(corpus_rows)
        for line in text.split("\n")
    ]
    shingle_sets = [shingles(line) for _, line in all_lines]
    frequencies = Counter(s for line_shingles in shingle_sets for s in line_shingles)
    inverted_index = defaultdict(list)
    parents = list(range(len(all_lines)))

    def find_root(i):
        return i if parents[i] == i else find_root(parents[i])

    # Prefix filter: lines with Jaccard similarity >= 0.8 share a shingle in the rarest 20% of each.
    for i, line_shingles in enumerate(shingle_sets):
        prefix = sorted(line_shingles, key=lambda s: (frequencies[s], s))[
            : len(line_shingles) // 5 + 1
        ]
        for j in {j for shingle in prefix for j in inverted_index[shingle]}:
            sizes = len(line_shingles), len(shingle_sets[j])
            if 5 * min(sizes) >= 4 * max(sizes) and 9 * len(
                line_shingles & shingle_sets[j]
            ) >= 4 * sum(sizes):
                min_root, max_root = sorted([find_root(i), find_root(j)])
                parents[max_root] = min_root
        for shingle in prefix:
            inverted_index[shingle].append(i)
    expected = Counter(
        doc_id for i, (doc_id, _) in enumerate(all_lines) if parents[i] != i
    )
    result_df = queries.line_dedup(spark, corpus_folder)
    removed_counts = Counter(dict(result_df.select("doc_id", "n_removed").collect()))
    assert (
        removed_counts <= expected
        and removed_counts.total() >= 0.998 * expected.total()
    )


def test_finds_all_matches_in_templated_boilerplate(spark):
    randint = random.Random(0).randint
    rows = [
        (
            i,
            f"Posted to the forum on 2024-{randint(1, 4)}-{randint(10, 28)} by member {randint(100, 140)}",
        )
        for i in range(700)
    ]
    config = LineMatchConfig(miss_rate=1e-6, block_shingles=1024)
    assert to_multiset(
        deduplicate_lines(documents(spark, rows), config)
    ) == to_multiset(brute_force_line_dedup(rows))


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
