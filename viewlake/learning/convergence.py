"""Convergence checks for model training."""

# Spark ML estimators require an iteration limit. This one is far above what they need to reach their tolerances.
MAX_ITERATIONS = 2_000


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def require_convergence(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the {model_name} did not converge in {MAX_ITERATIONS} iterations"
        )
