"""A support vector machine on words with a subsequence string kernel.

Two words are alike as far as they share runs of ``ORDER`` letters in order,
gaps allowed, so an insult with an inserted, doubled or replaced character
stays close to the plain one.  The kernel is approximated by its values at
a few landmark words (Nyström); the trained machine is then one weight per
letter subsequence, and scoring a text takes a few table lookups per letter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

ORDER = 4
REACH = 5  # letters from the first to the last of a subsequence, at most
DECAY = 0.6  # per letter of a gap

_BITS = 5
_CODE = np.full(256, 31, np.int32)  # punctuation and other signs
_CODE[[32, *range(9, 14)]] = 0  # between words
_CODE[97:123] = np.arange(1, 27)
_CODE[65:91] = np.arange(1, 27)
_CODE[192:] = 30
_CODE[128:192] = 27 + np.arange(64) % 3
# Signs that stand in for letters.
for _sign, _letter in zip("013457@$", "oieastas"):
    _CODE[ord(_sign)] = _CODE[ord(_letter)]
# An insult stands in so many marked texts, after so many different words.
MIN_TEXTS, MIN_CONTEXTS = 2, 3
# An insult is so many times as frequent in marked texts as in clean ones.
TELLING_RATIO = 10
END_OF_TEXT = 1  # a byte between texts, over which no word goes on
SIZE = 1 << (_BITS * ORDER)
GAPS = [(*inner, last) for last in range(ORDER - 1, REACH) for inner in combinations(range(1, last), ORDER - 2)]


def _subsequences(codes: np.ndarray):
    """For every way to place gaps: first letters that start one inside a word, its number and its weight."""
    spaces = np.cumsum(codes == 0)
    for gaps in GAPS:
        last = gaps[-1]
        if len(codes) <= last:
            return
        size = len(codes) - last
        number = codes[:size]
        for gap in gaps:
            number = number << _BITS | codes[gap : gap + size]
        yield spaces[:size] == spaces[last - 1 : last - 1 + size], number, DECAY ** (last - ORDER + 1)


def letters(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letters in UTF-8 bytes with single spaces between words, and where in ``text`` each stands.

    What people put into a word to get it past a filter is left out: signs
    between letters, repeats of a letter, and spaces between single letters.
    There is a space at both ends, at places -1 and ``len(text)``.
    """
    codes = np.zeros(len(text) + 2, np.int32)
    codes[1:-1] = _CODE[text]
    places = np.arange(-1, len(text) + 1)
    for _ in range(3):  # signs next to a space count as space
        edge = np.zeros(len(codes), bool)
        edge[1:-1] = (codes[1:-1] == 31) & ((codes[:-2] == 0) | (codes[2:] == 0))
        codes[edge] = 0
    between_texts = np.zeros(len(codes), bool)
    between_texts[1:-1] = text == END_OF_TEXT
    codes[between_texts] = 0
    codes, places, between_texts = _only(codes != 31, codes, places, between_texts)
    codes, places, between_texts = _only(_changes(codes, between_texts), codes, places, between_texts)
    spaces = np.flatnonzero(codes == 0)
    single = np.diff(spaces) == 2
    inner = spaces[1:-1][single[:-1] & single[1:]]
    kept = np.ones(len(codes), bool)
    kept[inner[~between_texts[inner]]] = False
    codes, places, between_texts = _only(kept, codes, places, between_texts)
    return _only(_changes(codes, between_texts), codes, places)


def _only(kept: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(array[kept] for array in arrays)


def _changes(codes: np.ndarray, always: np.ndarray) -> np.ndarray:
    """Codes that differ from the one before, the last one, and those to keep ``always``."""
    kept = always.copy()
    kept[0] = kept[-1] = True
    kept[1:] |= codes[1:] != codes[:-1]
    return kept


def word_scores(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every space, and the summed weights of the word after it over the root of its length."""
    sums = np.zeros(len(codes), np.float32)
    for inside, numbers, weight in _subsequences(codes):
        sums[: len(numbers)] += weights[numbers] * (inside * np.float32(weight))
    spaces = np.flatnonzero(codes == 0)
    lengths = np.diff(np.append(spaces, len(codes)))
    return spaces, np.add.reduceat(sums, spaces) / np.sqrt(lengths)


def _joined(words: list[bytes]) -> np.ndarray:
    """Codes of words, which are bytes of codes themselves, with spaces around."""
    return np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8).astype(np.int32)


def profile(word: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The word's subsequences and their weights: its kernel with another word is that word's score under them."""
    found = [(numbers[inside], np.full(inside.sum(), weight)) for inside, numbers, weight in _subsequences(_joined([word]))]
    numbers, weights = (np.concatenate(part) if part else np.zeros(0) for part in (list(zip(*found)) or [(), ()]))
    return numbers.astype(np.int64), (weights / np.sqrt(len(word) + 1)).astype(np.float32)


def _kernel(words: list[bytes], profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    codes = _joined(words)
    table = np.zeros(SIZE, np.float32)
    columns = []
    for numbers, weights in profiles:
        np.add.at(table, numbers, weights)
        columns.append(word_scores(codes, table)[1][: len(words)])
        table[numbers] = 0
    return np.stack(columns, axis=1).astype(np.float64)


def _train(words: list[bytes], marks: np.ndarray, importance: np.ndarray, landmarks: list[bytes], cost: float = 10.0) -> np.ndarray:
    """Weights per subsequence, and the offset last, of a machine that tells ``marks`` 1 from -1."""
    profiles = [profile(word) for word in landmarks]
    among = _kernel(landmarks, profiles)
    roots, axes = np.linalg.eigh((among + among.T) / 2)
    good = roots > 1e-6 * roots.max()
    whiten = axes[:, good] / np.sqrt(roots[good])
    features = np.hstack([_kernel(words, profiles) @ whiten, np.ones((len(words), 1))])
    solution = np.zeros(features.shape[1])
    ridge = np.eye(len(solution))
    ridge[-1, -1] = 1e-6
    for _ in range(30):  # Newton steps on the squared hinge loss
        margin = 1 - marks * (features @ solution)
        active = margin > 0
        part, weight = features[active], 2 * cost * importance[active]
        slope = ridge @ solution - part.T @ (weight * marks[active] * margin[active])
        step = np.linalg.solve(ridge + (part.T * weight) @ part, slope)
        solution -= step
        if np.abs(step).max() < 1e-6:
            break
    table = np.zeros(SIZE + 1, np.float32)
    for (numbers, weights), factor in zip(profiles, whiten @ solution[:-1]):
        np.add.at(table, numbers, (weights * factor).astype(np.float32))
    table[-1] = solution[-1]
    return table


def strongest_words(text: bytes, model: np.ndarray, count: int = 1) -> list[tuple[bytes, float]]:
    """The words of a text with the highest scores, as they are written there, best first."""
    codes, places = letters(np.frombuffer(text, np.uint8))
    spaces, scores = word_scores(codes, model[:-1])
    words = np.flatnonzero(np.diff(spaces) > 1)
    best = words[np.argsort(-scores[words], kind="stable")[:count]]
    return [(text[places[spaces[k] + 1] : places[spaces[k + 1] - 1] + 1], float(scores[k] + model[-1])) for k in best]


def _strongest(codes: np.ndarray, model: np.ndarray, count: int = 1) -> list[tuple[bytes, float]]:
    """The same for a text's codes, with words as bytes of codes."""
    spaces, scores = word_scores(codes, model[:-1])
    words = np.flatnonzero(np.diff(spaces) > 1)
    best = words[np.argsort(-scores[words], kind="stable")[:count]]
    return [(bytes(codes[spaces[k] + 1 : spaces[k + 1]].astype(np.uint8)), float(scores[k] + model[-1])) for k in best]


def _with_insertions(word: bytes, rng: np.random.Generator) -> list[bytes]:
    """The word with one more letter inside, as people write insults past a filter."""
    places = rng.integers(1, max(len(word), 2), 2)
    return [word[:k] + bytes([_CODE[sign]]) + word[k:] for k, sign in zip(places, rng.choice(list(b"xaeiou"), 2))]


def fit(texts: list[tuple[bytes, int]], landmarks: int = 300, clean_words: int = 16000, rounds: int = 4) -> tuple[np.ndarray, float, float]:
    """Learn insulting words from marked texts: the machine, and slope and middle of its logistic curve.

    A mark says only that a text holds an insult, not which word it is.
    It is taken to be each one that comes up next to different words, and far
    more often in marked texts than in clean ones.  Every round adds what the last machine wrongly
    found in clean texts to the clean words.  Every fourth text is kept out
    of this to fit the curve.
    """
    rng = np.random.default_rng(1)
    marked, clean = ([letters(np.frombuffer(text, np.uint8))[0] for text, mark in texts if bool(mark) == kind] for kind in (True, False))
    tuned = [t for k, t in enumerate(marked) if k % 4 or len(marked) < 8], [t for k, t in enumerate(clean) if k % 4 or len(clean) < 8]
    counts = _telling_words(*tuned)
    plain = sorted({word for text in tuned[1] for word in _words(text)} - set(counts))
    plain = [plain[k] for k in rng.permutation(len(plain))[:clean_words]]
    hard: set[bytes] = set()
    model = np.zeros(SIZE + 1, np.float32)
    for _ in range(rounds if counts and plain else 0):
        varied = [variant for word in sorted(counts) for variant in _with_insertions(word, rng)]
        words = [*counts, *varied, *plain, *sorted(hard)]
        positive = len(counts) + len(varied)
        importance = np.array([*counts.values(), *[1.0] * (len(varied) + len(plain)), *[3.0] * len(hard)])
        marks = np.where(np.arange(len(words)) < positive, 1.0, -1.0)
        near = [word for word, _ in counts.most_common(landmarks // 2)] + plain[: landmarks // 2]
        model = _train(words, marks, importance / importance.mean(), near)
        hard |= {word for text in tuned[1] for word, score in _strongest(text, model, 3) if score > -0.7 and word not in counts}
    return model, *_logistic(model, marked, clean)


def _words(codes: np.ndarray) -> list[bytes]:
    return [word for word in codes.astype(np.uint8).tobytes().split(b"\0") if word]


def _telling_words(marked: list[np.ndarray], clean: list[np.ndarray]) -> Counter[bytes]:
    """Words that marked texts have ``TELLING_RATIO`` times as often, after several different words, and after how many.

    What copies of one text have in common always follows the same word.
    """
    contexts: dict[bytes, set[bytes]] = defaultdict(set)
    in_marked: Counter[bytes] = Counter()
    for text in marked:
        words = _words(text)
        in_marked.update(set(words))
        for before, word in zip([b"", *words], words):
            contexts[word].add(before)
    in_clean = Counter(word for text in clean for word in set(_words(text)))
    scale = TELLING_RATIO * len(marked) / max(len(clean), 1)
    often = {w for w, texts in in_marked.items() if texts >= MIN_TEXTS and texts > scale * in_clean[w]}
    return Counter({w: len(before) for w, before in contexts.items() if w in often and len(before) >= MIN_CONTEXTS})


def _logistic(model: np.ndarray, marked: list[np.ndarray], clean: list[np.ndarray]) -> tuple[float, float]:
    """Put the middle of the curve between what kept-out clean and marked texts score."""
    high, low = ([s[0][1] for t in part[::4] if (s := _strongest(t, model))] for part in (marked, clean))
    if not high or not low:
        return 1.0, 1.0
    middles = np.unique([*high, *low])
    middles = (middles[1:] + middles[:-1]) / 2 if len(middles) > 1 else middles
    wrong = [np.mean(np.array(high) < m) + np.mean(np.array(low) >= m) for m in middles]
    good = middles[np.array(wrong) <= min(wrong) + 1e-12]
    return 8.0, float((good.min() + good.max()) / 2)
