"""Column expressions shared by the operators (all JVM-side built-ins)."""

from coverline.functions.columns import (
    clean_double,
    game_date_from_text,
    haversine_miles,
    mean_of_array,
    mean_of_field,
    norm_team,
    safe_ratio,
)

__all__ = ["clean_double", "game_date_from_text", "haversine_miles", "mean_of_array", "mean_of_field", "norm_team", "safe_ratio"]
