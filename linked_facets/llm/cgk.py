"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) encodes a string with a random walk: each
step emits the current symbol, and a random bit derived from the step and the symbol decides whether
to advance. Walks over two strings a few edits apart resynchronize after each edit, so their
embeddings have a small Hamming distance. Hashes of a few sampled positions are then likely to
collide (Zhang and Zhang, "EmbedJoin", 2017). Symbols here are 64-bit word hashes.
"""

from dataclasses import dataclass

import numpy as np

SAMPLES_PER_KEY = 4
KEYS_PER_WALK = 8
CALIBRATION_TRIALS = 400
MAX_WALKS = 512


@dataclass(frozen=True)
class CgkHash:
    """LSH function that runs random walks over windows of `size` symbols, with several keys per walk.

    Attributes:
        coins: Odd multipliers of shape (step, walk). The top bit of the product with a symbol
            decides whether the walk advances.
        samples: Step indices that make up each key, of shape (walk, key, sample).
        factors: Odd multipliers that combine the samples, of shape (walk, key, sample).
    """

    size: int
    coins: np.ndarray
    samples: np.ndarray
    factors: np.ndarray

    @staticmethod
    def draw(size: int, n_walks: int, rng: np.random.Generator) -> "CgkHash":
        """Sample a random hash function from the LSH family.

        A walk takes two steps per symbol on average. Further steps would mostly emit padding.
        """
        n_steps = 2 * size
        shape = (n_walks, KEYS_PER_WALK, SAMPLES_PER_KEY)
        samples = rng.integers(0, n_steps, shape)
        return CgkHash(
            size,
            _random_odd_integers(rng, (n_steps, n_walks)),
            samples,
            _random_odd_integers(rng, shape),
        )

    @staticmethod
    def for_recall(size: int, n_edits: int, recall: float, seed: int = 0) -> "CgkHash":
        """Calibrate a hash so that at least `recall` of string pairs `n_edits` apart share a key.

        Recall is estimated on simulated strings. The number of walks increases until the estimate
        is two standard errors above the target or no pair is missed.
        """
        rng = np.random.default_rng([seed, size, n_edits])
        originals = _random_odd_integers(rng, (CALIBRATION_TRIALS, size + n_edits))
        edited = np.stack(
            [_apply_random_edits(string, size, n_edits, rng) for string in originals]
        )
        symbols = np.concatenate([originals[:, :size], edited]).ravel()
        starts = np.arange(2 * CALIBRATION_TRIALS) * size
        recall_threshold = min(
            recall + 2 * (recall * (1 - recall) / CALIBRATION_TRIALS) ** 0.5, 1
        )
        n_walks = 1
        while n_walks <= MAX_WALKS:
            hasher = CgkHash.draw(size, n_walks, rng)
            original_keys, edited_keys = np.split(
                hasher.keys(symbols, starts, starts + size), 2, axis=1
            )
            if (original_keys == edited_keys).any(axis=0).mean() >= recall_threshold:
                return hasher
            n_walks += 1 + n_walks // 2
        raise ValueError(
            f"{n_edits} edits in {size} words are too many for a recall of {recall}"
        )

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the embeddings of the windows at `starts`, with shape (step, walk, window).

        Each window is truncated at its entry in `ends`. Walks pad with 0 after the last symbol.
        """
        ends = np.minimum(starts + self.size, ends)
        pointers = np.tile(starts, (self.coins.shape[1], 1))
        embeddings = np.empty((len(self.coins), *pointers.shape), np.uint64)
        for step_output, multipliers in zip(embeddings, self.coins[:, :, None]):
            np.multiply(
                symbols.take(pointers, mode="clip"), pointers < ends, out=step_output
            )
            pointers += (step_output * multipliers).view(np.int64) < 0
        return embeddings

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the LSH keys of the windows (see `embed`), with shape (key, window)."""
        walk_indices = np.arange(len(self.samples))[:, None, None]
        sampled = self.embed(symbols, starts, ends)[self.samples, walk_indices]
        return (sampled * self.factors[..., None]).sum(axis=2).reshape(-1, len(starts))


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


def _apply_random_edits(
    string: np.ndarray, size: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random deletions, substitutions and insertions, and return the first `size` symbols."""
    symbols = string.tolist()
    for pos in sorted(
        rng.choice(size, min(n_edits, size), replace=False), reverse=True
    ):
        new_symbol = int(rng.integers(1, 2**63))
        symbols[pos : pos + 1] = [[], [new_symbol], [new_symbol, symbols[pos]]][
            rng.integers(3)
        ]
    return np.array(symbols[:size], np.uint64)
