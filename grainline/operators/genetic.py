"""Genetic algorithm for feature selection. The small population is bred on the driver; scoring runs on Spark."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import mean

import numpy as np

from grainline.operators.fitness import FitnessEvaluator, score_masks
from grainline.operators.masks import Mask
from grainline.operators.partitioning import collect_at_most
from grainline.operators.splits import SEED

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GeneticConfig:
    """Search hyperparameters.

    ``crossover`` is a probability per pair, ``mutation`` per child, and ``flip`` per gene of a mutated child.
    """

    population: int = 30
    generations: int = 15
    crossover: float = 0.5
    mutation: float = 0.2
    flip: float = 0.05
    tournament: int = 3
    seed: int = SEED


@dataclass(frozen=True)
class Generation:
    """A population and its scores, sorted by descending fitness, then by ascending feature count."""

    number: int
    masks: list[Mask]
    fitness: list[float]

    @classmethod
    def ranked(
        cls, number: int, masks: Sequence[Mask], scores: dict[Mask, float]
    ) -> Generation:
        ranked_masks = sorted(masks, key=lambda mask: (-scores[mask], len(mask), mask))
        return cls(number, ranked_masks, [scores[mask] for mask in ranked_masks])

    @property
    def mean_fitness(self) -> float:
        return mean(self.fitness)


def _genes_to_mask(genes: np.ndarray, rng: np.random.Generator) -> Mask:
    """Return the indices of the enabled genes, or one random index if none are enabled."""
    return tuple(np.flatnonzero(genes).tolist()) or (int(rng.integers(len(genes))),)


def init_population(num_features: int, config: GeneticConfig) -> list[Mask]:
    rng = np.random.default_rng([config.seed, 0])
    return [
        _genes_to_mask(genes, rng)
        for genes in rng.random((config.population, num_features)) < 0.5
    ]


def breed_next_population(
    parents: Generation, num_features: int, config: GeneticConfig
) -> list[Mask]:
    """Return the next population: the best parent unchanged (elitism), plus offspring of tournament winners.

    Each generation is seeded independently, so a resumed search matches an uninterrupted one.
    """
    rng = np.random.default_rng([config.seed, parents.number + 1])
    population_size = len(parents.masks)
    winners = rng.integers(
        population_size, size=(population_size - 1, config.tournament)
    ).min(axis=1)
    genes = np.zeros((population_size - 1, num_features), bool)
    for child, winner in zip(genes, winners):
        child[list(parents.masks[winner])] = True
    for first, second in zip(genes[0::2], genes[1::2]):
        if rng.random() < config.crossover:
            swapped = rng.random(num_features) < 0.5
            first[swapped], second[swapped] = second[swapped], first[swapped]
    should_mutate = rng.random((population_size - 1, 1)) < config.mutation
    genes ^= should_mutate & (rng.random(genes.shape) < config.flip)
    return [parents.masks[0], *(_genes_to_mask(child, rng) for child in genes)]


def evolve(
    evaluator: FitnessEvaluator,
    population: Sequence[Mask],
    num_features: int,
    config: GeneticConfig,
    completed: Sequence[Generation] = (),
) -> Iterator[Generation]:
    """Yield the generations after the ``completed`` ones. Scores are cached, so no mask is evaluated twice."""
    scores: dict[Mask, float] = {(): 0.0}
    for generation in completed:
        scores.update(zip(generation.masks, generation.fitness))
    latest = completed[-1] if completed else None
    for generation_no in range(
        len(completed), config.generations + 1 if population else 0
    ):
        masks = (
            breed_next_population(latest, num_features, config)
            if latest
            else population
        )
        if unscored := sorted(set(masks) - scores.keys()):
            scores.update(dict.fromkeys(unscored, 0.0))
            rows = collect_at_most(
                score_masks(evaluator, unscored), len(unscored), "mask scores"
            )
            scores.update({unscored[row.mask_no]: row.fitness for row in rows})
        latest = Generation.ranked(generation_no, masks, scores)
        logger.info(
            "generation %d: best fitness %.4f with %d features, mean %.4f",
            generation_no,
            latest.fitness[0],
            len(latest.masks[0]),
            latest.mean_fitness,
        )
        yield latest
