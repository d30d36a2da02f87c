"""Spark execution hints that do not affect results."""


def without_codegen(expr: str) -> str:
    """Wrap ``expr`` so that the enclosing projection is excluded from whole-stage code generation.

    Whole-stage codegen fuses a wide projection into one method that is too large to JIT-compile. A projection with a
    lambda is split into many small methods instead, and runs about twice as fast. ``expr`` itself is interpreted, so
    it should be cheap or rarely evaluated.
    """
    return f"transform(array({expr}), same -> same)[0]"
