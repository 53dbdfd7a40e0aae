import numpy as np

from metricweave.llm.mixing import apportion, mix_targets, mixed_documents


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(2)
    for _ in range(200):
        votes, most = rng.integers(0, 50, 6), rng.integers(0, 12, 6)
        seats = int(rng.integers(0, 40))
        given = np.zeros(6, int)
        for _ in range(seats):
            quotients = np.where((given < most) & (votes > 0), votes / (2 * given + 1), -1)
            if quotients.max() < 0:
                break
            given[quotients.argmax()] += 1
        assert apportion(votes, seats, most).tolist() == given.tolist()


def test_excess_is_shared_by_the_others():
    assert mix_targets([10, 100, 100], [3, 1, 2], 300, 2).tolist() == [20, 280 / 3, 560 / 3]
    assert mix_targets([10, 100, 20], [3, 1, 2], 195, 2).tolist() == [20, 135, 40]


def test_mix_meets_targets(documents):
    rows = [(i, "word " * (i % 40), None, [None, "a", "b", "é"][i % 4]) for i in range(4000)]
    found = mixed_documents(documents(rows), block_words=50, shard_words=5000).toPandas()
    assert len(found) == 4000 and (found["taken"] <= 2 * found["size"]).all() and (found["taken"] >= 0).all()
    sources = found.groupby("target")["taken"].sum()
    assert (abs(sources - sources.index) <= 100).all()
    again = mixed_documents(documents(rows[::-1]), block_words=50, shard_words=5000).toPandas()
    assert dict(zip(found["doc_id"], found["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_mix_of_odd_rows(documents, odd_rows):
    found = mixed_documents(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows) and all(r["taken"] == 0 for r in found if r["size"] == 0)
    assert mixed_documents(documents([])).count() == 0
