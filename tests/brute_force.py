"""Slow, simple reference implementations of the library's algorithms, working one character or pair at a time."""

from __future__ import annotations

import math
import string
import unicodedata
from collections import Counter

import numpy as np
import regex

from tests.odd_tables import CONTRACTIONS, LEMMAS, LEXICON, STOP_WORDS


def expand(text: str) -> str:
    def expand_contraction(match: regex.Match) -> str:
        return dict(CONTRACTIONS).get(match[0].lower().replace("’", "'"), match[0])

    return regex.sub(r"[\pL\pN_]+(?:['’][\pL\pN_]+)*", expand_contraction, text)


def normalize(text: str) -> str:
    lowered = "".join(char for char in text if not char.isdecimal()).lower()
    valid_chars = (
        char
        for char in lowered
        if unicodedata.category(char)[0] in "LN" or char == "_" or char.isspace()
    )
    return " ".join("".join(valid_chars).split())


def clean(text: str, language: str = "english") -> str:
    lemmas = {form: lemma for lang, form, lemma in LEMMAS if lang == language}
    words = normalize(expand(text)).split()
    return " ".join(
        lemmas.get(word, word) for word in words if (language, word) not in STOP_WORDS
    )


def sentiment_tokens(text: str) -> list[str]:
    tokens = [token for token in text.split() if len(token) > 1]
    return [
        stripped if len(stripped := token.strip(string.punctuation)) > 1 else token
        for token in tokens
    ]


def valences(text: str) -> list[float]:
    tokens = sentiment_tokens(text)
    words = dict(enumerate(token.lower() for token in tokens))
    upper_flags = [
        bool(regex.search(r"\p{Lu}", token)) and not regex.search(r"\p{Ll}", token)
        for token in tokens
    ]
    caps_boosts = [
        0.733 if is_upper and not all(upper_flags) else 0 for is_upper in upper_flags
    ]
    lexicon = {
        kind: {t: v for t, k, v in LEXICON if k == kind}
        for kind in ("word", "booster", "negator", "idiom")
    }
    but_index = min((i for i, word in words.items() if word == "but"), default=None)
    result = []
    for i, word in words.items():
        if word not in lexicon["word"] or (word, words.get(i + 1)) == ("kind", "of"):
            result.append(0.0)
            continue
        valence = lexicon["word"][word] + math.copysign(
            caps_boosts[i], lexicon["word"][word]
        )
        for lag, damping, never_so_factor in (
            (1, 1, -0.74),
            (2, 0.95, 1.5),
            (3, 0.9, 1.25),
        ):
            prev_word = words.get(i - lag)
            if prev_word in lexicon["booster"]:
                valence += (
                    (-1 if valence < 0 else 1)
                    * (lexicon["booster"][prev_word] + caps_boosts[i - lag])
                    * damping
                )
            elif prev_word in lexicon["negator"]:
                valence *= (
                    never_so_factor
                    if prev_word == "never" and words[i - lag + 1] in ("so", "this")
                    else -0.74
                )
        valence = lexicon["idiom"].get(f"{words.get(i - 1)} {word}", valence)
        if words.get(i - 1) == "least" and words.get(i - 2) not in ("at", "very"):
            valence *= -0.74
        result.append(
            valence if but_index is None else valence * (0.5 if i < but_index else 1.5)
        )
    return result


def scores(text: str) -> tuple[float, float, float, float]:
    values = valences(text)
    n_questions = text.count("?")
    if not values:
        return 0.0, 0.0, 0.0, 0.0
    emphasis = 0.292 * min(text.count("!"), 4) + (
        0.96 if n_questions > 3 else 0.18 * n_questions if n_questions > 1 else 0
    )
    total = sum(values) + emphasis * np.sign(round(sum(values), 10))
    positive = sum(v + 1 for v in values if v > 0)
    negative = sum(1 - v for v in values if v < 0)
    weights = (
        negative + emphasis * (negative > positive),
        values.count(0),
        positive + emphasis * (positive > negative),
    )
    return *(round(weight / sum(weights), 3) for weight in weights), round(
        float(total / math.sqrt(total**2 + 15)), 4
    )


def split_csv(text: str) -> list[list[str] | None]:
    """Parse the records after the header into lists of fields, with None for a record with an unclosed quote."""
    records = []
    fields = [""]
    state = "fresh"
    start = 0
    pos = 0
    text += "\n"
    while pos < len(text):
        char = text[pos]
        if state == "quoted":
            if char != '"' or text[pos + 1] == '"':
                fields[-1] += char
                pos += char == '"'
            else:
                state = "plain"
        elif char == '"' and state == "fresh":
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "fresh"
        elif char == "\n":
            records += [fields] if text[start:pos] not in ("", "\r") else []
            fields, state, start = [""], "fresh", pos + 1
        elif text[pos : pos + 2] != "\r\n":
            fields[-1], state = fields[-1] + char, "plain"
        pos += 1
    return records[1:] + ([None] if state == "quoted" else [])


def cosine_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / np.where(norm_products > 0, norm_products, 1)


def nearest(
    similarities: np.ndarray, k: int, above: float = -2, skip_self: bool = True
) -> list[tuple]:
    """Return each row's top ``k`` neighbours as (row index, column index, similarity, rank) tuples."""
    neighbours = []
    for i, row in enumerate(similarities.tolist()):
        candidates = [
            j
            for j, score in enumerate(row)
            if score > above and not (skip_self and j == i)
        ]
        top_k = sorted(candidates, key=lambda j: (-round(row[j], 9), j))[:k]
        neighbours += [(i, j, row[j], rank) for rank, j in enumerate(top_k, 1)]
    return neighbours


def component_roots(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def rating_core(
    rows: list[tuple], min_item_ratings: int, min_user_ratings: int
) -> list[tuple]:
    rows = [row for row in rows if None not in row and not math.isnan(row[2])]
    while True:
        per_user, per_item = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        filtered = [
            row
            for row in rows
            if per_user[row[0]] >= min_user_ratings
            and per_item[row[1]] >= min_item_ratings
        ]
        if len(filtered) == len(rows):
            return rows
        rows = filtered


def principal_axes(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` principal axes and their explained variance ratios.

    Each axis is oriented so that its largest-magnitude entry is positive.
    """
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    oriented_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:k]]
    )
    return oriented_axes, singular_values[:k] ** 2 / np.sum(singular_values**2)


def logistic_probabilities(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray, c: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by accelerated gradient descent and predict probabilities for ``test``."""
    one_hot = (labels[:, None] == np.unique(labels)).astype(float)
    x, x_test = (
        np.column_stack([rows - train.mean(axis=0), np.ones(len(rows))])
        for rows in (train, test)
    )
    update_mask = [0, 1] if one_hot.shape[1] == 2 else 1

    def predict_proba(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(
            features @ weights - (features @ weights).max(axis=1, keepdims=True)
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    penalty = np.diag([1.0] * train.shape[1] + [0.0])
    preconditioner = np.linalg.inv(c * x.T @ x / 2 + penalty)
    weights = lookahead = np.zeros((x.shape[1], one_hot.shape[1]))
    for _ in range(1500):
        updated = (
            lookahead
            - preconditioner
            @ (c * x.T @ (predict_proba(x, lookahead) - one_hot) + penalty @ lookahead)
            * update_mask
        )
        weights, lookahead = updated, updated + 0.95 * (updated - weights)
    return predict_proba(x_test, weights)


def weighted_f1(actual: list, predicted: list) -> float:
    support = Counter(actual)
    n_predicted = Counter(predicted)
    true_positives = Counter(
        label for label, prediction in zip(actual, predicted) if label == prediction
    )
    return sum(
        n * 2 * true_positives[label] / (n + n_predicted[label])
        for label, n in support.items()
    ) / len(actual)


def gain_over_majority(actual: list, predicted: list) -> float:
    return weighted_f1(actual, predicted) - weighted_f1(
        actual, [Counter(actual).most_common(1)[0][0]] * len(actual)
    )
