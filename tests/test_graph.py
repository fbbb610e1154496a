"""Graph jobs against brute-force computations in plain Python on the same rows."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

from tests.conftest import duck
from tunestar import jobs


def test_components_match_union_find(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT DISTINCT CAST(userId AS INTEGER), song, artist FROM listen_events "
        "WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL"
    ).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, song, artist in rows:
        a, b = find(("u", user)), find(("s", song, artist))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for user, _, _ in rows:
        members[find(("u", user))].append(user)
    want = {}
    for users in members.values():
        us = set(users)
        for u in us:
            want[u] = (min(us), len(us))
    got = {r.user_id: (r.component, r.component_size) for r in jobs.listener_song_components(spark, sf001).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    rows = duck(sf001).execute(
        """
        WITH p AS (SELECT DISTINCT * FROM listen_events),
        q AS (SELECT artist, lag(artist) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession) AS prev,
                     row_number() OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession) AS rn
              FROM p WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL)
        SELECT prev, artist, count(*) FROM q WHERE rn > 1 GROUP BY 1, 2
        """
    ).fetchall()
    out = defaultdict(float)
    nodes = set()
    for a, b, w in rows:
        out[a] += w
        nodes |= {a, b}
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(2000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b, w in rows:
            new[b] += 0.85 * rank[a] * w / out[a]
        delta = max(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta <= 1e-13:
            break
    got = {r.artist: r.rank for r in jobs.artist_transition_rank(spark, sf001).collect()}
    assert set(got) == nodes
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-10
