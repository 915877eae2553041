"""Detect when a Spark ML solver reaches its iteration limit without converging."""

import logging

log = logging.getLogger(__name__)

MAX_ITERATIONS = 500


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        log.warning(
            "The %s has not converged after %d iterations", model_name, iterations
        )
