"""Multiple-instance learning with a leaky noisy-OR model (Viola, Platt and Zhang, 2005).

An instance is positive with probability ``sigmoid(BIAS + sum of its feature weights)``. A bag is
negative only if all its instances are negative and no unobserved cause (the *leak*) makes it
positive. In terms of hazards, ``-log(1 - p)``, the noisy-OR reduces to a sum.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Gradient = Callable[[np.ndarray], np.ndarray]

# Low enough that a million instances with no features do not make a bag positive.
BIAS = -16.0

# Pseudo-count of negative bags, so that a few labels cannot push the leak probability to 1.
_PRIOR_NEGATIVES = 2
_STEPS, _STEP_SIZE = 300, 0.3
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.95


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with sparse features: ``instance[i]`` has ``feature[i]``."""

    is_positive: np.ndarray
    importance: np.ndarray
    bag_of_instance: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def fit(
    gradient_fn: Gradient, initial_probs: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the model to the bag labels and return the feature weights and the leak hazard.

    ``gradient_fn`` returns the :func:`loss_gradient` over all bags, whether local or distributed.
    ``initial_probs`` estimates the probability that each feature alone makes an instance positive.
    Weights are non-negative, and the L1 ``penalty`` drives redundant features to zero.
    The likelihood is maximised with projected Adam.
    """
    params = np.append(np.log(initial_probs / (1 - initial_probs)) - BIAS, -4.0)
    lower_bounds = np.append(np.zeros(len(initial_probs)), BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        leak_prior = _PRIOR_NEGATIVES * probability(softplus(params[-1]))
        gradient = gradient_fn(params) + np.append(
            np.full(len(initial_probs), penalty), leak_prior
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        lr = _STEP_SIZE * min(1, 3 * (1 - step / _STEPS)) / (1 - _MOMENTUM**step)
        update = (
            lr
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-12)
        )
        params = np.maximum(params - update, lower_bounds)
    return params[:-1], float(softplus(params[-1]))


def loss_gradient(bags: Bags, values: np.ndarray) -> np.ndarray:
    """Return the loss gradient at ``values`` (weights, then the leak logit), summed over bags."""
    weights, leak_logit = values[:-1], values[-1]
    n_instances = len(bags.bag_of_instance)
    n_bags = len(bags.is_positive)
    hazards = softplus(
        BIAS + np.bincount(bags.instance, weights[bags.feature], n_instances)
    )
    bag_hazards = softplus(leak_logit) + np.bincount(
        bags.bag_of_instance, hazards, n_bags
    )
    bag_grad = bags.importance * (1 - bags.is_positive / probability(bag_hazards))
    instance_grad = bag_grad[bags.bag_of_instance] * probability(hazards)
    weight_grad = np.bincount(bags.feature, instance_grad[bags.instance], len(weights))
    leak_grad = bag_grad.sum() * probability(softplus(leak_logit))
    return np.append(weight_grad, leak_grad)
