"""Contact components equal a union-find over the same memberships."""

import random

from chatlake.operators.graph import component_labels, connected_components
from tests.rows import table


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_conv = {}
    for conv, user in pairs:
        by_conv.setdefault(conv, []).append(user)
        find(user)
    for users in by_conv.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for u in parent:
        comp.setdefault(find(u), []).append(u)
    out = {}
    for members in comp.values():
        label = min(members)
        for u in members:
            out[u] = (label, len(members))
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    pairs = [(f"c{rnd.randint(0, 60)}", f"u{rnd.randint(0, 150):03d}") for _ in range(220)]
    pairs += [("hot", f"u{i:03d}") for i in range(0, 150, 7)]  # one big chat
    pairs += [("chain0", "z9"), ("chain0", "z8"), ("chain1", "z8"), ("chain1", "z7"), ("chain2", "z7"),
              ("chain2", "z6"), ("chain0", "z9")]  # a path and a repeated row
    members = table(spark, "chat_members", [{"conversation_id": c, "user_id": u} for c, u in pairs])
    got = {r.user_id: (r.component, r.component_size) for r in connected_components(members).collect()}
    assert got == _union_find(pairs)


def test_long_chains_settle(spark):
    n = 300
    for order in (random.Random(1).sample(range(n), n), [0, *range(n - 1, 0, -1)]):
        links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
        assert {r.label for r in component_labels(links).collect()} == {0}
