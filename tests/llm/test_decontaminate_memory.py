"""Looking for benchmark passages takes no more memory for many texts than for a few."""

from __future__ import annotations

import tracemalloc

from cartrank.llm.decontaminate import ItemAutomaton, scan_texts, split_words


def test_one_text_is_held_as_words_at_a_time():
    automaton = ItemAutomaton([("item", split_words("w1 w2 w3"))], 13)
    text = " ".join(f"w{n}" for n in range(2_000))
    tracemalloc.start()
    sizes, found = scan_texts(automaton, [text, None] * 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [2_000, 0] * 100 and found[0] == ([[1, 4]], {"item"})
    assert peak < 1_000_000
