"""What Python workers remember between steps."""

from roadledger.llm.common import Memo


def test_only_the_latest_step_is_remembered():
    first, second = (Memo(lambda words: map(len, words)) for _ in range(2))
    first.learn(["one", "three"])
    assert first == {"one": 3, "three": 5}
    second.learn(["seven"])
    assert (first, first.chars, second) == ({}, 0, {"seven": 5})
    first.learn(["one"])
    assert (first, second) == ({"one": 3}, {})
