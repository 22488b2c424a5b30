"""Check the pointer-doubling hierarchy operators against a naive parent-by-parent traversal."""

import random

import pytest

from tallyhouse.operators.hierarchy import (
    LOOP,
    MISSING,
    broken_chains,
    count_descendants,
    paths_from_root,
)
from tests.helpers import assert_same_rows, make_df


def make_parent_chain(names, top):
    return dict(zip(names, [top, *names]))


def loops_with_tails():
    """Build cycles of various lengths, each with tails whose node names sort before and after the cycle's."""
    rng, parents = random.Random(5), {}
    for length in (1, 2, 3, 4, 5, 7, 8, 9, 16, 21):
        cycle = rng.sample([f"m{length}-{n}" for n in range(length)], length)
        parents |= make_parent_chain(cycle, top=cycle[-1])
        for prefix, step in [("a", 1), ("b", -1), ("z", 1)]:
            parents |= make_parent_chain(
                [f"{prefix}{length}-{n:02}" for n in range(19)][::step],
                top=rng.choice(cycle),
            )
    return parents


def long_chains_beside_a_long_loop():
    cycle = [f"loop{n}" for n in range(300)]
    rooted, dangling = (
        [f"{prefix}{n}" for n in range(140)] for prefix in ("rooted", "dangling")
    )
    return (
        make_parent_chain(rooted, top=None)
        | make_parent_chain(dangling, top="gone")
        | make_parent_chain(cycle, top=cycle[-1])
    )


def random_links():
    rng = random.Random(6)
    names = [f"n{n}" for n in range(400)]
    neighbours = [names[max(0, index - 9) : index + 3] for index in range(len(names))]
    return {
        name: rng.choice([None, "gone", *candidates * 3])
        for name, candidates in zip(names, neighbours)
    }


def flat_chart():
    return {"boss": None, "loner": None, "orphan": "gone"} | {
        f"n{n}": "boss" for n in range(50)
    }


def short_loop_with_a_longer_tail():
    """Build a cycle that is detected after one iteration, well before its tail is resolved."""
    return make_parent_chain("zyabcdefg", top="y")


@pytest.mark.parametrize(
    "build",
    [
        loops_with_tails,
        long_chains_beside_a_long_loop,
        random_links,
        flat_chart,
        short_loop_with_a_longer_tail,
    ],
)
def test_matches_naive_traversal(spark, build):
    parents = build()
    expected_paths = []
    expected_broken = []
    descendants = {node: set() for node in parents}
    for node in parents:
        path, ancestor = [node], parents[node]
        while ancestor in parents and ancestor not in path:
            path.append(ancestor)
            descendants[ancestor].add(node)
            ancestor = parents[ancestor]
        if ancestor is None:
            expected_paths.append((node, path[-1], path[::-1]))
        elif ancestor in parents:
            expected_broken.append(
                (
                    node,
                    parents[node],
                    LOOP,
                    min(path[path.index(ancestor) :]),
                    ancestor == node,
                )
            )
        else:
            expected_broken.append((node, parents[node], MISSING, ancestor, False))
    expected_counts = [
        (node, sum(parents[n] == node for n in nodes), len(nodes))
        for node, nodes in descendants.items()
    ]

    edges = make_df(spark, "node string, parent string", list(parents.items()))
    assert_same_rows(paths_from_root(edges).collect(), expected_paths)
    assert_same_rows(broken_chains(edges).collect(), expected_broken)
    assert_same_rows(count_descendants(edges).collect(), expected_counts)


def test_rejects_duplicate_nodes(spark):
    edges = make_df(
        spark, "node string, parent string", [("a", None), ("a", "b"), ("b", "a")]
    )
    with pytest.raises(ValueError, match="'a' occurs 2 times"):
        paths_from_root(edges)
