"""SQL expressions over incident history columns."""

from tailback import codes
from tailback.functions.clock import utc_date
from tailback.functions.geodesy import in_utm_range
from tailback.functions.numbers import nearest_integer
from tailback.functions.sql import is_in

# A _1 or _2 suffix distinguishes the two directions of one incident.
HAS_DIRECTION = "(endswith(jam_id, '_1') OR endswith(jam_id, '_2'))"
INCIDENT_ID = f"IF({HAS_DIRECTION}, substring(jam_id, 1, length(jam_id) - 2), jam_id)"

OBSERVED_DATE = utc_date("request_time")
REPORTED_DELAY = "IF(delay_time_s > 0, delay_time_s, NULL)"

CAN_DELAY = (
    f"(NOT {is_in('jam_type', codes.NON_DELAYING_TYPES)} AND delay_length_m > 0)"
)
IS_JAM = f"(jam_type = {codes.JAM})"
IS_ROADWORK = is_in("jam_type", codes.ROADWORK_TYPES)
HAS_ROAD = "(road <> '')"
IN_UTM_RANGE = in_utm_range("longitude", "latitude")


def map_cell(cells_per_degree: int | str = 100) -> dict[str, str]:
    """Return the grid indices ``cell_x`` and ``cell_y`` of a row's position at the given resolution."""
    return {
        "cell_x": nearest_integer(f"longitude * {cells_per_degree}"),
        "cell_y": nearest_integer(f"latitude * {cells_per_degree}"),
    }
