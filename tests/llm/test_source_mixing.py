import pytest

from stratum.llm.source_mixing import mix_sources, mixed_documents


def expected_targets(sizes):
    """Share out by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    open_names, left, target = set(names), sum(sizes.values()), {}
    while open_names:
        total = sum(weight[name] for name in open_names)
        above = {name for name in open_names if left * weight[name] / total > 3 * sizes[name]}
        if not above:
            return target | {name: left * weight[name] / total for name in open_names}
        target |= {name: 3 * sizes[name] for name in above}
        left -= sum(3 * sizes[name] for name in above)
        open_names -= above
    return target


@pytest.mark.parametrize("counts", [{"a": 900, "b": 300, "c": 30, "d": 300, None: 20}, {"a": 50}, {"é": 400, "z": 1, "B": 2},
                                    dict.fromkeys("abcdef", 100), {"a": 100, "b": 200, "c": 300}])
def test_sources_come_near_their_targets(documents, counts):
    rows = [(k * 10000 + i, " ".join(["w"] * (i % 5 + 1)), name) for k, (name, n) in enumerate(counts.items()) for i in range(n)]
    sizes = {name: sum(i % 5 + 1 for i in range(n)) for name, n in counts.items()}
    mixed = mix_sources(documents(rows)).collect()
    assert len(mixed) == len(rows) and max(len(r.times) for r in mixed) <= 3
    for name, target in expected_targets(sizes).items():
        own = [r for r in mixed if r.source == name]
        assert own[0].source_size == sizes[name] and own[0].target == pytest.approx(target)
        assert abs(sum(len(r.times) * r["size"] for r in own) - target) <= 5
    assert sum(len(r.times) * r["size"] for r in mixed) <= sum(sizes.values())


def test_reruns_agree_and_odd_rows_stay(documents, odd_rows):
    docs = documents(odd_rows)
    first, second = (sorted(map(str, mix_sources(docs).collect())) for _ in range(2))
    assert first == second and len(first) == len(odd_rows)
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(documents([(1, None), (2, "")])).collect()[0].times == []
    assert mixed_documents(docs).schema == docs.schema


def test_each_row_is_mixed_on_its_own(documents):
    # One id on many rows, and many rows without an id.
    docs = documents([(7, f"a{i} b c") for i in range(30)] + [(None, f"d{i} e f") for i in range(30)])
    mixed = [r.text for r in mixed_documents(docs).collect()]
    assert len(mixed) == len(set(mixed)) == 60
