"""Score blending, tiered decisions and their audit text.

All of these are column expressions over score columns, so they can be
applied to any scored table and checked without a fitted model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_LABELS = ("BLOCK", "BLOCK_SMURFING", "BLOCK_NOVEL")
ALERT_LABELS = ("BLOCK", "BLOCK_NOVEL", "BLOCK_SMURFING", "REVIEW")

# Block-threshold multiplier and precision estimate by number of degraded
# critical features (0 to 5).
HEALTH_MULTIPLIERS = [1.0, 1.05, 1.05, 1.15, 1.30, 1.30]
PRECISION_ESTIMATES = [1.000, 0.971, 0.956, 0.803, 0.600, 0.589]


def blend(gb: str = "gb_prob", rf: str = "rf_prob", w_gb: float = 0.5, w_rf: float = 0.5) -> Column:
    """Weighted sum of the boosted-tree and forest probabilities."""
    return F.lit(float(w_gb)) * F.col(gb) + F.lit(float(w_rf)) * F.col(rf)


def anomaly_flag(ae_t: Column, iso_t: Column, ae: str = "ae_error", iso: str = "iso_score") -> Column:
    """AE error or isolation score at or above its threshold."""
    return F.coalesce((F.col(ae) >= ae_t) | (F.col(iso) >= iso_t), F.lit(False))


def two_path(score: Column, anomaly: Column, block: float | Column = 0.77) -> Column:
    b = block if isinstance(block, Column) else F.lit(float(block))
    return (F.when(score >= b, F.lit("BLOCK")).when(anomaly, F.lit("REVIEW")).otherwise(F.lit("ALLOW")))


def three_tier(score: Column, seq: Column, anomaly: Column, block: float | Column = 0.77,
               seq_block: float = 0.5, seq_review: float = 0.26) -> Column:
    b = block if isinstance(block, Column) else F.lit(float(block))
    return (F.when(score >= b, F.lit("BLOCK"))
            .when((seq >= seq_block) & anomaly, F.lit("BLOCK_NOVEL"))
            .when(anomaly | (seq >= seq_review), F.lit("REVIEW"))
            .otherwise(F.lit("ALLOW")))


def effective_block_threshold(block: float, multiplier: Column) -> Column:
    """min(block x multiplier, 0.99), or the block threshold itself at 1."""
    return F.when(multiplier == 1.0, F.lit(float(block))).otherwise(
        F.least(F.lit(float(block)) * multiplier, F.lit(0.99)))


def hardened(score: Column, seq: Column, anomaly: Column, smurf: Column, block_threshold: Column,
             seq_block: float = 0.5, seq_review: float = 0.26) -> Column:
    """Five-way decision; the first matching tier wins."""
    return (F.when(score >= block_threshold, F.lit("BLOCK"))
            .when(smurf, F.lit("BLOCK_SMURFING"))
            .when((seq >= seq_block) & anomaly, F.lit("BLOCK_NOVEL"))
            .when(anomaly | (seq >= seq_review), F.lit("REVIEW"))
            .otherwise(F.lit("ALLOW")))


def blocked(decision: Column) -> Column:
    return decision.isin(*BLOCK_LABELS).cast("int")


def sharpen(score: Column, low: float = 0.10, high: float = 0.90) -> Column:
    """Middle scores (both ends included) become low x 0.5."""
    return F.when((score >= low) & (score <= high), F.lit(low * 0.5)).otherwise(score)


def sigmoid_calibrate(score: Column, temperature: float = 1.0, bias: float = 0.0) -> Column:
    t = max(float(temperature), 1e-6)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(score - F.lit(float(bias))) / F.lit(t)))


def card_decision(score: Column, threshold: float = 0.5) -> Column:
    return F.when(score >= threshold, F.lit("FRAUD")).otherwise(F.lit("LEGIT"))


def explanation(score: Column, gb: Column, rf: Column, ae: Column, seq: Column, decision: Column,
                flags: Sequence[tuple[str, Column]]) -> Column:
    """Audit text: component scores, the label and the reason flags."""
    body = F.concat(
        F.lit("V5 Hybrid | V3-Ensemble="), _fmt(score, 4), F.lit(" (XGB="), _fmt(gb, 3),
        F.lit(", RF="), _fmt(rf, 3), F.lit(") | V4-AE="), _fmt(ae, 4), F.lit(" | Seq="), _fmt(seq, 4),
        F.lit(" | Decision="), decision)
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name) if isinstance(name, str) else name)
                                      for name, cond in flags]))
    return F.when(F.size(names) > 0, F.concat(body, F.lit(" | Flags: "), F.array_join(names, ","))
                  ).otherwise(body)


def _fmt(x: Column, decimals: int) -> Column:
    """Fixed-point text, rounded half to even on the exact binary value."""
    pattern = "0." + "0" * decimals
    return F.call_function("format_number", x, F.lit(pattern))
