"""Default variance thresholds and sketch error bounds for the jobs."""

# Variance thresholds for the exact low-variance triple search.
EXACT_TAUS = (20, 50, 310, 360, 410)
LOWEST_TAU = 20
VERY_LOW_TAU = 50
LOW_TAU = 410

# Thresholds for sketch searches: one for low variance, two for high variance.
SKETCH_LOW_TAU = 400
HIGH_TAU = 200000
VERY_HIGH_TAU = 1000000

# Sketch error bounds for general use, the low-variance search and a full parameter sweep.
EPSILON = 0.01
LOW_EPSILONS = (0.001, 0.01)
SWEEP_EPSILONS = (0.0001, 0.001, 0.002, 0.01)

# Float vectors are multiplied by the scale and floored; the threshold applies to the quantised vectors.
EMBEDDING_SCALE = 1000
EMBEDDING_TAU = 27000
