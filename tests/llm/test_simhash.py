"""Tests for SimHash fingerprints, links and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    make_document,
    write_data_dir,
    create_docs_df,
    generate_text,
)
from tests.results import values
from trailwatch.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return sorted(
        (b, a)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )


def collect_hamming_links(
    spark, fingerprints: dict[int, int], max_distance: int, segments: int
) -> list[tuple[int, int]]:
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = spark.createDataFrame(
        signed_rows, "node long, fingerprint long"
    ).coalesce(2)
    return values(simhash.hamming_links(nodes_df, max_distance, segments).distinct())


def test_groups_are_connected_components_of_similar_fingerprints(
    spark, tmp_path, mixed_bag
):
    words = generate_text(1500, 1).split()
    edited_docs = []
    for step in range(25):
        words[step * 50] = f"edit{step}"
        edited_docs.append(make_document(5000 - step, " ".join(words)))
    docs = mixed_bag + edited_docs
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    components = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in brute_force_pairs(fingerprints, 2):
        low, high = sorted([components[a], components[b]])
        components = {
            doc_id: low if root == high else root for doc_id, root in components.items()
        }
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in components.items()
    )

    result_df = queries.near_duplicate_components(spark, write_data_dir(tmp_path, docs))
    assert values(result_df) == sorted(
        (i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (2, 1), (2, 2), (2, 5), (5, 3)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    bits = [0, 1, 2, 3, 30, 31, 32, 33, 61, 62, 63]
    flip_masks = [
        sum(1 << b for b in rng.sample(bits, rng.randint(0, 4))) for _ in range(400)
    ]
    fingerprints = dict(enumerate({rng.choice(centres) ^ mask for mask in flip_masks}))
    assert collect_hamming_links(
        spark, fingerprints, distance, segments
    ) == brute_force_pairs(fingerprints, distance)


def test_finds_all_links_in_skewed_bucket(spark):
    rng = random.Random(3)
    odd_bits_only = {rng.getrandbits(64) & 0xAAAAAAA for _ in range(2600)}
    assert len(odd_bits_only) > 1 + 64 + 64 * 63 // 2
    even_bit_flipped = {
        value ^ 1 << rng.randrange(0, 64, 2) for value in [*odd_bits_only][:200]
    }
    fingerprints = dict(enumerate(odd_bits_only | even_bit_flipped))
    assert collect_hamming_links(spark, fingerprints, 2, 2) == brute_force_pairs(
        fingerprints, 2
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    docs = [
        make_document(9, text.upper()),
        make_document(4, text),
        make_document(None, text),
    ]
    docs += [make_document(5, other_text)] * 2 + [
        make_document(7, None),
        make_document(8, " "),
    ]
    docs_df = create_docs_df(
        spark, docs, clashing=["fingerprint", "component_id", "rank", "node"]
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "rank") == [
        (4, "extra"),
        (5, "extra"),
        (7, "extra"),
    ]
