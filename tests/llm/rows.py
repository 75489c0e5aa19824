"""Rows for the tests of the text operators.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, size long, key string"


def odd_rows():
    """Copies, near copies, shared passages, periodic text, repeated rows, nulls and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    for k in range(0, 30, 3):
        changed = texts[k].split()
        changed[rng.randrange(len(changed))] = "Changed"
        texts += [" ".join(changed), texts[k + 1] + "\n " + passage, texts[k + 2].upper()]
    texts += [None, "", " \n", "aaa " * 200, "x" * 450, "Ab\tc  d", "ab c d", "abcd", "日本語 テキスト <|endoftext|> ok"]
    rows = [(k, text, "en", f"s{k % 3}" if k % 7 else None, 1, "clash") for k, text in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[5], None, None, None, None)]
