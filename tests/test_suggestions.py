"""Game suggestions worked out block by block equal those from all scores at once."""

from __future__ import annotations

import random
from collections import defaultdict

from viewlens.operators import audiences


def test_blocks_give_the_best_of_all_games(spark, monkeypatch):
    monkeypatch.setattr(audiences, "BLOCK_CELLS", 60)
    monkeypatch.setattr(audiences, "SETS_PER_PART", 7)
    draw = random.Random(5)
    # Made up for the test: channels with up to five of 20 games, some with one nobody else streams.
    streamed = {f"u{i}": {f"g{draw.randrange(20)}" for _ in range(draw.randint(1, 5))} for i in range(40)} | {"alone": {"rare"}}
    silver = spark.createDataFrame([(u, g) for u, games in streamed.items() for g in games] * 2, "user_id string, game_id string")
    catalog = spark.createDataFrame([("g1", "One")], "game_id string, name string")
    channels = defaultdict(set)
    for user, games in streamed.items():
        for game in games:
            channels[game].add(user)
    expected = {}
    for user, games in streamed.items():
        near = lambda x: sum(len(channels[x] & channels[g]) / len(channels[x] | channels[g]) for g in games)
        scores = {x: near(x) for x in channels.keys() - games if near(x) > 0}
        best = sorted(scores, key=lambda x: (-round(scores[x], 9), x))[:4]
        expected |= {(user, i + 1): (x, "One" if x == "g1" else None, round(scores[x], 9)) for i, x in enumerate(best)}
    found = audiences.suggest_games(silver, catalog, 4).collect()
    assert {(r.user_id, r.position): (r.game_id, r.game_name, round(r.score, 9)) for r in found} == expected
    assert len(found) == len(expected)
    assert audiences.suggest_games(silver.limit(0), catalog).count() == 0
