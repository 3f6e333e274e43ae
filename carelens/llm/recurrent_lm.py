"""A gated recurrent language model in numpy: training by truncated backpropagation, and scoring of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in the first class. The second holds twice as many, the third three times, as rarer words fill them less often.
FIRST_CLASS = 64


def class_of(words: np.ndarray) -> np.ndarray:
    """The class of each word id: 0 for rare words (id 0), then 1, 2, ... by falling frequency."""
    return np.ceil((np.sqrt(8 * ((words + FIRST_CLASS - 1) // FIRST_CLASS) + 1) - 1) / 2).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Chances of all columns, computed in place; scores of this model are far from overflow."""
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _log_chance(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-softmax of one chosen column per row; scores of this model are far from overflow."""
    return scores[np.arange(len(chosen)), chosen] - np.log(np.exp(scores).sum(axis=1))


def start_model(counts: np.ndarray, rare_count: float, hidden: int = 32, seed: int = 1) -> dict[str, np.ndarray]:
    """A model that starts out with the corpus' word frequencies.

    Word ids 1, 2, ... are the frequent words by falling count and fill the
    classes in turn; id 0 and class 0 stand for all others.
    """
    rng = np.random.default_rng(seed)
    weights = np.maximum(counts, 1e-6)
    classes = class_of(np.arange(1, len(counts) + 1))
    by_class = np.bincount(classes, weights, minlength=1)
    inner = np.log(weights / by_class[classes]) if len(counts) else weights
    by_class[0] = rare_count + 1.0

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3 / np.sqrt(hidden), shape)

    model = {
        "input": small(len(counts) + 1, 3 * hidden),
        "recurrent": small(hidden, 3 * hidden),
        "class_weights": small(hidden, len(by_class)) * 0.1,
        "class_bias": np.log(by_class / by_class.sum()),
        "word_weights": small(len(counts), hidden) * 0.1,
        "word_bias": inner,
    }
    return {name: value.astype(np.float32) for name, value in model.items()}


def _step(given: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One word further, from what the word gives to the gates: the new state, and the gates it came from."""
    hidden = state.shape[1]
    kept = state @ recurrent
    gates = _sigmoid(given[:, : 2 * hidden] + kept[:, : 2 * hidden])
    update, reset = gates[:, :hidden], gates[:, hidden:]
    candidate = np.tanh(given[:, 2 * hidden :] + reset * kept[:, 2 * hidden :])
    return candidate + update * (state - candidate), update, reset, candidate, kept[:, 2 * hidden :]


def _by_class(classes: np.ndarray, words: np.ndarray, total: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each class of frequent words: where its words are, which rows have a word of it, and the words' places in it."""
    for number in range(1, int(classes.max(initial=0)) + 1):
        rows = np.flatnonzero(classes == number)
        if len(rows):
            start = FIRST_CLASS * number * (number - 1) // 2
            yield slice(start, min(start + FIRST_CLASS * number, total)), rows, words[rows] - 1 - start


def word_log_probabilities(model: dict[str, np.ndarray], states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural log of P(class) * P(word in its class) for each state and the word that follows; rare words stop at the class."""
    classes = class_of(words)
    result = _log_chance(states @ model["class_weights"] + model["class_bias"], classes)
    for inside, rows, places in _by_class(classes, words, len(model["word_bias"])):
        result[rows] += _log_chance(states[rows] @ model["word_weights"][inside].T + model["word_bias"][inside], places)
    return result


def score_documents(
    model: dict[str, np.ndarray], words: np.ndarray, first: np.ndarray, opening: int, window: int = 16, together: int = 4096
) -> np.ndarray:
    """Natural log-likelihood of each whole document ``words[first[d]:first[d + 1]]``.

    Documents run side by side, longest first, a window of words at a time;
    each one's state is carried from window to window until it ends.
    """
    lengths = np.diff(first)
    result = np.zeros(len(lengths))
    by_length = np.argsort(-lengths, kind="stable")
    hidden = len(model["recurrent"])
    for begin in range(0, len(by_length), together):
        docs = by_length[begin : begin + together]
        sizes, starts = lengths[docs], first[docs]
        state = np.zeros((len(docs), hidden), np.float32)
        previous = np.full(len(docs), opening)
        for at in range(0, int(sizes.max(initial=0)), window):
            states, targets, owners = [], [], []
            for step in range(at, min(at + window, int(sizes[0]))):
                running = int(np.searchsorted(-sizes, -step))
                state = _step(model["input"][previous[:running]], model["recurrent"], state[:running])[0]
                previous = words[starts[:running] + step]
                states.append(state)
                targets.append(previous)
                owners.append(docs[:running])
            scores = word_log_probabilities(model, np.concatenate(states), np.concatenate(targets))
            result += np.bincount(np.concatenate(owners), scores, len(result))
    return result


def train(
    model: dict[str, np.ndarray],
    words: np.ndarray,
    first: np.ndarray,
    opening: int,
    window: int = 16,
    together: int = 256,
    rate: float = 0.8,
    squares: dict[str, np.ndarray] | None = None,
) -> dict[str, np.ndarray]:
    """One pass over the documents by backpropagation truncated to ``window`` words, with per-weight step sizes.

    The documents are laid end to end in up to ``together`` parallel streams; the
    state is carried from window to window, and an end word separates texts.
    ``squares`` holds what the step sizes derive from, and is kept up to date for
    the next texts. A model without them starts with fewer streams, so that it
    takes at least a thousand steps.
    """
    squares = {} if squares is None else squares
    least_steps = 1 if squares else 1000
    model = {name: value.copy() for name, value in model.items()}
    for name, value in model.items():
        squares.setdefault(name, np.full_like(value, 1e-2))
    hidden = len(model["recurrent"])
    text = words[first[0] : first[-1]]
    together = max(1, min(together, len(text) // (least_steps * window)))
    length = len(text) // together
    streams = text[: length * together].reshape(together, length).T
    state = np.zeros((together, hidden), np.float32)
    previous = np.full(together, opening)
    for at in range(0, length, window):
        targets = streams[at : at + window]
        inputs = np.concatenate((previous[None], targets[:-1]))
        states, steps = [state], []
        for word in model["input"][inputs]:
            state, *gates = _step(word, model["recurrent"], states[-1])
            states.append(state)
            steps.append(gates)
        before, after = np.stack(states[:-1]), np.stack(states[1:])
        changes, by_state = _output_gradients(model, after.reshape(-1, hidden), targets.ravel())
        by_state = by_state.reshape(after.shape)
        update, reset, candidate, kept = map(np.stack, zip(*steps))
        to_update = (before - candidate) * update * (1 - update)
        to_candidate = (1 - update) * (1 - candidate * candidate)
        to_reset = kept * reset * (1 - reset)
        given, later = np.empty((len(inputs), together, 3 * hidden), np.float32), np.zeros_like(state)
        through = np.empty_like(given)
        for step in range(len(inputs) - 1, -1, -1):
            later += by_state[step]
            inner = later * to_candidate[step]
            given[step, :, :hidden] = later * to_update[step]
            given[step, :, hidden : 2 * hidden] = inner * to_reset[step]
            given[step, :, 2 * hidden :] = inner
            through[step] = given[step]
            through[step, :, 2 * hidden :] *= reset[step]
            later = later * update[step] + through[step] @ model["recurrent"].T
        changes.append(("recurrent", slice(None), before.reshape(-1, hidden).T @ through.reshape(-1, 3 * hidden)))
        order = np.argsort(inputs, axis=None, kind="stable")
        ids, cuts = np.unique(inputs.ravel()[order], return_index=True)
        by_word = np.add.reduceat(given.reshape(-1, 3 * hidden)[order], cuts)
        squares["input"][ids] += by_word**2
        model["input"][ids] -= rate * by_word / np.sqrt(squares["input"][ids])
        for name, inside, gradient in changes:
            weights, square = model[name][inside], squares[name][inside]
            square += gradient * gradient
            gradient *= rate
            gradient /= np.sqrt(square)
            weights -= gradient
        previous = targets[-1]
    return model


def _output_gradients(
    model: dict[str, np.ndarray], states: np.ndarray, words: np.ndarray
) -> tuple[list[tuple[str, slice, np.ndarray]], np.ndarray]:
    """Gradients of the mean negative log-likelihood: by the weights that took part, with their place, and by the states."""
    scale = np.float32(1 / len(words))
    classes = class_of(words)
    error = _softmax(states @ model["class_weights"] + model["class_bias"])
    error[np.arange(len(words)), classes] -= 1
    error *= scale
    changes = [("class_weights", slice(None), states.T @ error), ("class_bias", slice(None), error.sum(axis=0))]
    by_state = error @ model["class_weights"].T
    for inside, rows, places in _by_class(classes, words, len(model["word_bias"])):
        before, weights = states[rows], model["word_weights"][inside]
        inner = _softmax(before @ weights.T + model["word_bias"][inside])
        inner[np.arange(len(rows)), places] -= 1
        inner *= scale
        changes += [("word_weights", inside, inner.T @ before), ("word_bias", inside, inner.sum(axis=0))]
        by_state[rows] += inner @ weights
    return changes, by_state
