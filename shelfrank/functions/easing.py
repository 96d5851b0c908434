"""Easing functions that prevent an outlier in one feature from dominating a score."""

EASINGS = ("sqrt", "log", "sqrt_asym", "log_asym")

# exp() overflows a double slightly above this value.
_MAX_EXPONENT = 700


def ease(value: str, method: str) -> str:
    """Build SQL that compresses `value` with a square root or logarithm, preserving sign and order.

    The `_asym` methods compress only positive values and penalize negative ones exponentially.
    """
    if method not in EASINGS:
        raise ValueError(
            f"Unknown easing method {method!r}; choose one of {', '.join(EASINGS)}."
        )
    sql_function = "sqrt" if method.startswith("sqrt") else "log1p"
    if method.endswith("_asym"):
        return f"IF({value} < 0, 1 - exp(least(-({value}), {_MAX_EXPONENT})), {sql_function}({value}))"
    return f"(signum({value}) * {sql_function}(abs({value})))"
