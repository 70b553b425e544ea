"""The traffic feed's incident-type and severity codes."""

# Incident types and their display names.
TYPE_NAMES = {
    1: "Unknown",
    3: "Accident Cleared",
    6: "Traffic Jam",
    7: "Roadwork",
    8: "Accident",
    9: "Long Term Roadwork",
    13: "Unknown",
}

CLEARED_ACCIDENT = 3
JAM = 6
ROADWORK = 7
ACCIDENT = 8
LONG_TERM_ROADWORK = 9

UNKNOWN_TYPES = (1, 13)
ROADWORK_TYPES = (ROADWORK, LONG_TERM_ROADWORK)
# Types that never delay a route.
NON_DELAYING_TYPES = (1, 3, 13)

# Severities, their display names and their colours on the map.
SEVERITY_NAMES = {
    0: "No Delay",
    1: "Slow Traffic",
    2: "Queuing Traffic",
    3: "Stationary Traffic",
    4: "Closed",
}
SEVERITY_COLORS = {1: "yellow", 2: "orange", 3: "red", 4: "white"}

CLOSED = 4

POLL_INTERVAL_S = 120
