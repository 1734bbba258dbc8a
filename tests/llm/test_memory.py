"""What Python workers keep after a task."""

import pyarrow as pa

from claimflow.llm import memory, pieces


def test_memory_is_given_back_after_the_last_batch(monkeypatch):
    calls = []
    monkeypatch.setattr(memory, "give_back", lambda: calls.append("given"))
    lengths = memory.each_batch(lambda batch: calls.append(len(batch)) or pa.array([len(batch)]), iter([pa.array([1]), pa.array([1, 2])]))
    assert [x.to_pylist() for x in lengths] == [[1], [2]]
    assert calls == [1, 2, "given"]


def test_an_encoder_starts_without_the_memory_of_earlier_tasks(monkeypatch):
    calls = []
    monkeypatch.setattr(pieces, "give_back", lambda: calls.append("given"))
    with pieces.remembered(lambda words: [[1] for _ in words]) as encoder:
        assert calls == ["given"]
        assert len(encoder(["a", "b"])) == 2
    assert calls == ["given", "given"]
