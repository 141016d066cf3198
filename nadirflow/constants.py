"""Service-level objectives and nominal values shared across jobs."""

MINUTE = 60
HOUR = 3600
DAY = 86400

# Health check thresholds and scheduling intervals, in seconds.
FRESH_SECONDS = 15
ACTIVE_SECONDS = 60
NO_DATA_AGE_SECONDS = 999999
CHECK_INTERVAL_SECONDS = 300
RETENTION_SECONDS = 86400
TRIGGER_SECONDS = 2

# Expected ranges (inclusive), and the standard deviations below which a metric is stable.
ALTITUDE_RANGE_KM = (400.0, 420.0)
VELOCITY_RANGE_KMH = (27000.0, 28500.0)
STABLE_ALTITUDE_KM = 1.0
STABLE_VELOCITY_KMH = 50.0

# The position service returns only coordinates; these placeholders fill the missing fields.
PLACEHOLDER_ALTITUDE_KM = 408.0
PLACEHOLDER_VELOCITY_KMH = 27600.0

DAYLIGHT = "daylight"
ECLIPSED = "eclipsed"

# Earth dimensions, the nominal low Earth orbit period, and a vehicle's ground coverage radius.
EARTH_RADIUS_KM = 6371.0
EQUATOR_KM = 40075.0
KM_PER_DEGREE = 111.0
NOMINAL_ORBIT_MINUTES = 92.68
COVERAGE_RADIUS_KM = 500.0

# A gap this long between readings ends a track segment, visit, spell, arc or pass.
TRACK_BREAK_SECONDS = 300

# Range of epoch seconds supported by a relational TIMESTAMP column (inclusive).
VALID_EPOCH_RANGE = (1, 2147483647)
