"""A generative model of noisy voters, fitted by expectation-maximisation.

Every voter says 1, 0 or nothing about an item of unknown class.  The model learns
how each voter behaves in either class, and from that the chance of class 1 for
each pattern of votes.  Voters that repeat each other are not counted twice: each
one may depend on one other voter, along the tree of the strongest dependences.

It takes distinct vote patterns with their counts, which Spark gathers; their
number is bounded by the number of voters, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The vote of a voter that says nothing.
ABSTAIN = 2


@dataclass(frozen=True)
class LabelModel:
    """`prior` of class 1; `tables[j][c, u, v]` is the chance that voter j votes v in
    class c when the voter it depends on voted u (any u, for a voter without one)."""

    prior: float
    parents: tuple[int, ...]
    tables: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of votes."""
        logs = np.tile(np.log([1 - self.prior, self.prior]), (len(votes), 1))
        for voter, parent in enumerate(self.parents):
            logs += np.log(self.tables[voter][:, votes[:, parent], votes[:, voter]]).T
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each voter is right when it votes."""
        one = self.posterior(votes)
        right = np.where(votes == 1, one[:, None], 1 - one[:, None]) * (votes != ABSTAIN)
        return (counts @ right) / np.maximum(counts @ (votes != ABSTAIN), 1e-9)


def _dependence_tree(votes: np.ndarray, weights: np.ndarray) -> tuple[int, ...]:
    """Parents along the tree with the most mutual information within the classes."""
    voters = votes.shape[1]
    shared = np.full((voters, voters), -1.0)
    for left in range(voters):
        for right in range(left):
            for weight in weights.T:
                joint = np.full((3, 3), 1e-9)
                np.add.at(joint, (votes[:, left], votes[:, right]), weight)
                joint /= joint.sum()
                apart = joint.sum(1, keepdims=True) * joint.sum(0, keepdims=True)
                shared[left, right] += weight.sum() / weights.sum() * (joint * np.log(joint / apart)).sum()
            shared[right, left] = shared[left, right]
    parents, inside = [0] * voters, [0]
    while len(inside) < voters:
        outside = [voter for voter in range(voters) if voter not in inside]
        part = shared[np.ix_(inside, outside)]
        best = np.unravel_index(np.argmax(part), part.shape)
        parents[outside[best[1]]] = inside[best[0]]
        inside.append(outside[best[1]])
    return tuple(parents)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, correlated: bool = False,
                    rounds: int = 50, smoothing: float = 1.0) -> LabelModel:
    """Fit the model to distinct `votes` (rows of 0, 1 and `ABSTAIN`) and their `counts`.

    It starts from the share of votes for 1.  A voter that depends on none is its
    own parent, and its table ignores the parent's vote.
    """
    said = (votes != ABSTAIN).sum(1)
    one = np.where(said > 0, ((votes == 1).sum(1) + 0.5) / (said + 1), 0.5)
    parents = tuple(range(votes.shape[1]))
    for number in range(rounds):
        weights = np.stack([1 - one, one], 1) * counts[:, None]
        if correlated and number == rounds // 2:
            parents = _dependence_tree(votes, weights)
        tables = np.full((votes.shape[1], 2, 3, 3), smoothing)
        for voter, parent in enumerate(parents):
            for label in (0, 1):
                if parent == voter:
                    alone = np.bincount(votes[:, voter], weights[:, label], minlength=3)
                    tables[voter, label] += alone[None, :]
                else:
                    np.add.at(tables[voter, label], (votes[:, parent], votes[:, voter]), weights[:, label])
        tables /= tables.sum(-1, keepdims=True)
        prior = float(np.clip(weights[:, 1].sum() / max(weights.sum(), 1e-9), 1e-4, 1 - 1e-4))
        model = LabelModel(prior, parents, tables)
        one = model.posterior(votes)
    return model
