"""Column expressions for mean speeds, speed classes and traffic jam detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, try_divide, when

from roadpulse.settings import CLASS_WIDTH, JAM_SPEED, N_CLASSES


def mean_speed() -> Column:
    """Return ``speed_sum / vehicle_count`` for each row; null if there are no vehicles."""
    return try_divide("speed_sum", "vehicle_count")


def weighted_mean_speed() -> Column:
    """Aggregate rows into a mean speed weighted by vehicle count, rather than a mean of means."""
    return try_divide(F.sum(to_double("speed_sum")), F.sum(to_double("vehicle_count")))


def to_double(col_name: str) -> Column:
    """Cast a stored total to double. Totals may have 15 digits, so a long sum could overflow."""
    return col(col_name).cast("double")


def speed_class(
    speed: Column, class_width: int = CLASS_WIDTH, n_classes: int = N_CLASSES
) -> Column:
    """Bucket ``speed`` into classes of ``class_width`` km/h; the last class has no upper bound."""
    max_class = n_classes - 1
    return (
        when(speed >= max_class * class_width, max_class)
        .otherwise(floor(speed / class_width))
        .cast("int")
    )


def class_midpoint(class_index: Column) -> Column:
    """Return the midpoint speed of a class."""
    return (class_index + 0.5) * CLASS_WIDTH


def is_jammed(speed: Column) -> Column:
    """Check whether a measured mean speed is at or below the jam threshold."""
    return speed <= JAM_SPEED


def is_congested(class_index: Column, class_width: int = CLASS_WIDTH) -> Column:
    """Check whether the lower bound of a speed class is at or below the jam threshold."""
    return class_index * class_width <= JAM_SPEED
