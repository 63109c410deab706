"""Trading strategy parameters."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class TradingRules:
    """Parameters that define the prediction target and convert predictions into trades.

    A bar is labelled as a rise if the close ``horizon`` bars later exceeds ``rise`` times its own
    close. ``gate`` is the minimum probability required to trade, and ``trade_size`` is the order
    notional in the quote asset. A long exits at ``take_profit`` or ``stop`` times the close; a
    short uses the mirrored levels.
    """

    gate: float = 0.56
    trade_size: float = 100
    horizon: int = 6
    rise: float = 1.001
    take_profit: float = 1.01
    stop: float = 0.995

    def __post_init__(self):
        if not (0 <= self.gate <= 1 and self.trade_size > 0 and self.horizon > 0):
            raise ValueError(
                "the gate must be a probability, and trade size and horizon positive"
            )
        if not (0 < self.stop < 1 < self.take_profit and self.rise >= 1):
            raise ValueError(
                "rise, take_profit and stop are factors, like 1.001, 1.01 and 0.995"
            )


def to_decimal(value: float) -> Decimal:
    """Convert a float to a Decimal via its string form to avoid binary rounding error."""
    return Decimal(str(value))
