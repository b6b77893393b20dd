"""Test edit distance joins against brute-force comparison, and the deduplication built on them."""

from itertools import combinations
from random import Random

import pytest

from ledgermill.operators import similarity
from ledgermill.operators.matching import explode_aliases, with_code
from ledgermill.plans.matching import unmatched_suggestions
from ledgermill.plans.party_links import (
    archive_merge_duplicates,
    near_duplicate_entries,
)
from ledgermill.sources.archives import read_archives
from tests.books import entry, make_review_row, make_invoice_line
from tests.support import collect_sorted_rows

LETTERS = "aB甲𠮷（( "


def cleaned(name):
    return "".join(name.lower().split()).replace("（", "(").replace("）", ")")


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution = previous[column] + (left_char != right_char)
            current.append(min(substitution, previous[column + 1] + 1, current[-1] + 1))
        previous = current
    return previous[-1]


def generate_misspelled_names(seed, count):
    """Generate synthetic names by applying up to two random edits to stems of edge-case lengths."""
    lengths = (0, 1, 3, 9, 31, 32, 34, 60)
    stems = [
        "".join(Random(length).choices(LETTERS[:-1], k=length)) for length in lengths
    ]
    rng, names = Random(seed), []
    for name in rng.choices(stems, k=count):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos] + rng.choice(["", *LETTERS]) + name[pos + rng.randrange(2) :]
            )
        names.append(name)
    return names


@pytest.mark.usefixtures("scattered")
def test_near_duplicates_are_exactly_the_pairs_within_one_edit(
    spark, books, monkeypatch
):
    monkeypatch.setattr(similarity, "ENTRIES_PER_TILE", 2)
    expected = []
    for kind in ("customer", "supplier"):
        names = generate_misspelled_names(kind, 110)
        books.add(
            f"{kind}_archive",
            [entry(n, f"{999 - n}", name) for n, name in enumerate(names)],
        )
        for (left_id, left), (right_id, right) in combinations(
            enumerate(map(cleaned, names)), 2
        ):
            if left and right and edit_distance(left, right) <= 1:
                expected.append(
                    (
                        kind,
                        f"{999 - left_id}",
                        f"{999 - right_id}",
                        edit_distance(left, right),
                    )
                )
    assert collect_sorted_rows(near_duplicate_entries(spark, books.path)) == sorted(
        expected
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("most_per_frame", [similarity.MOST_ENTRIES_PER_FRAME, 1])
def test_suggests_nearest_entry_for_unmatched_names(
    spark, books, monkeypatch, most_per_frame
):
    monkeypatch.setattr(similarity, "MOST_ENTRIES_PER_FRAME", most_per_frame)
    archive_names = generate_misspelled_names("known", 40)
    invoice_names = generate_misspelled_names("written", 400)
    books.add(
        "customer_archive",
        [entry(n, f"{999 - n}", name) for n, name in enumerate(archive_names)],
    )
    lines = [
        make_invoice_line(n, name)
        for n, name in enumerate([*invoice_names, None, "合计"])
    ]
    books.add("invoice_lines", lines)
    expected = []
    for name in filter(cleaned, set(invoice_names) - set(archive_names)):
        distance, entry_id = min(
            (edit_distance(cleaned(name), candidate), n)
            for n, candidate in enumerate(map(cleaned, archive_names))
            if candidate
        )
        if distance <= 2:
            expected.append(
                (name, f"{999 - entry_id}", archive_names[entry_id], distance)
            )
    assert {(distance, len(name) > 40) for name, _, _, distance in expected} >= {
        (2, True),
        (2, False),
    }
    assert collect_sorted_rows(unmatched_suggestions(spark, books.path)) == sorted(
        expected
    )


def test_duplicates_merge_into_the_oldest_entry(spark, books, results):
    customers = [
        entry(1, "A", "临江精密机械有限公司"),
        entry(2, "padded", " 临江精密机械有限公司", parent_name="临江集团"),
        entry(3, "typo", "临江精密机械有限司", "临江机械"),
        entry(4, "typo of typo", "临江精机械有限司"),
        entry(5, "site 1", "远山建设第1项目部"),
        entry(6, "site 2", "远山建设第2项目部"),
        entry(7, "east", "青禾东方食品有限公司"),
        entry(8, "denied", "青禾西方食品有限公司"),
        entry(9, "short", "白露厂"),
        entry(10, "confirmed", "白鹭厂"),
        entry(11, "too short", "白云厂"),
        entry(12, "north", "松涛北岭纺织有限公司", "北岭纺织"),
        entry(13, "own short name", "松涛南岭纺织有限公司", "南岭纺织"),
    ]
    reviews = [
        ("青禾西方食品有限公司", "east", 0),
        ("白鹭厂", "short", 1),
        (None, "A", 1),
    ]
    books.add("customer_archive", customers)
    books.add("supplier_archive", [entry(2, "S", "临江精密机械有限公司")])
    books.add(
        "match_reviews",
        [make_review_row(n, *review) for n, review in enumerate(reviews)],
    )

    merged = archive_merge_duplicates(spark, books.path, results.path)
    assert merged.count() == len(customers) + 1
    retired = dict(
        collect_sorted_rows(merged.where("is_retired"), "party_code", "surviving_code")
    )
    assert retired == {
        "padded": "A",
        "typo": "A",
        "typo of typo": "A",
        "confirmed": "short",
    }
    survivor = results.read("merged_archives").where("party_code = 'A'")
    assert collect_sorted_rows(survivor) == [
        ("customer", "A", 1, "临江精密机械有限公司", "临江机械", "临江集团", 4)
    ]


def test_ambiguous_name_matching_two_parties_is_not_merged(spark, books, results):
    customers = [
        entry(1, "north", "松涛北岭纺织有限公司", "北岭纺织"),
        entry(2, "south", "松涛南岭纺织有限公司", "南岭纺织"),
        entry(3, "between", "松涛岭纺织有限公司"),
        entry(4, "south again", "松涛南岭纺织有限公司 "),
        entry(5, "east", "青禾东方食品有限公司"),
        entry(6, "west", "青禾西方食品有限公司"),
        entry(7, "neither", "青禾方食品有限公司"),
        entry(8, "namesake", "白露厂"),
        entry(9, "denied namesake", "白露厂"),
    ]
    reviews = [
        make_review_row(1, "青禾西方食品有限公司", "east", 0),
        make_review_row(2, "白露厂", "denied namesake", 0),
    ]
    books.add("customer_archive", customers).add("match_reviews", reviews)
    retired = archive_merge_duplicates(spark, books.path, results.path).where(
        "is_retired"
    )
    assert collect_sorted_rows(retired, "party_code", "surviving_code") == [
        ("south again", "south")
    ]
    conflicts = collect_sorted_rows(
        results.read("disputed_entries"), "entry_id", "dispute"
    )
    assert conflicts == [
        (n, "short_names" if n < 5 else "verdict") for n in range(1, 10)
    ]


def test_merge_keeps_retired_names_as_aliases_and_remaps_parents(spark, books, results):
    customers = [
        entry(1, "A", "临江精密机械有限公司", "临江机械"),
        entry(2, "typo", "临江精密机械有限司", "临江 机械"),
        entry(3, "branch", "分厂", parent_name="临江精密机械有限司"),
    ]
    archive_merge_duplicates(
        spark, books.add("customer_archive", customers).path, results.path
    )
    merged = results.read("merged_archives")
    parents = dict(collect_sorted_rows(merged, "party_code", "parent_name"))
    assert parents == {"A": None, "branch": "临江精密机械有限公司"}
    original_aliases = explode_aliases(read_archives(spark, books.path)).select(
        "party_kind", "party_name"
    )
    lookup_table = merged.unionByName(
        results.read("retired_names"), allowMissingColumns=True
    )
    codes = dict(
        collect_sorted_rows(
            with_code(original_aliases, lookup_table), "party_name", "customer_code"
        )
    )
    assert codes.pop("分厂") == "branch" and list(codes.values()) == ["A"] * 4
