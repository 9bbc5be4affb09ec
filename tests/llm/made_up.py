"""Words and sentences made up for the tests."""

import random

WORDS = {
    "en": "the of and river stone morning window quiet letter garden winter paper music harbour silver".split(),
    "de": "der und nicht straße fluss morgen fenster garten winter brief musik hafen silber wolke zwischen".split(),
}


def sentence(words, seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(n))
