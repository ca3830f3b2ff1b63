"""Defaults and code books shared by the jobs.

Clock (`as_of`), zone and city are parameters of every job; these are their
defaults. The code books are fixed vocabularies of the landed feeds.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

# Local zone of every landed time text.
ZONE = "Asia/Shanghai"

# Administrative code of the city whose feeds are loaded.
CITY_CODE = 440300

# Default load clock: rows dated after it are "in the future".
AS_OF = "2024-04-08 00:00:00"


def local_epoch(text: str, zone: str = ZONE) -> int:
    """Epoch seconds of a local `yyyy-MM-dd HH:mm:ss` text in `zone`."""
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=ZoneInfo(zone)).timestamp())


AS_OF_EPOCH = local_epoch(AS_OF)

# Plausible fix box (inclusive) for positions in the country.
LNG_MIN, LNG_MAX = 73.66, 135.05
LAT_MIN, LAT_MAX = 3.86, 53.55

# Speeds at or above this value (km/h) are sensor faults.
MAX_SPEED = 900

# Vehicle class code by the class keyword used in fleet folders and relays.
FLEET_CLASS_BY_KEYWORD = {
    "charterbus": 16,
    "coachbus": 1,
    "danger": 64,
    "driving": 8,
    "dumper": 256,
    "freight": 4,
    "others": 128,
}

# Fare tap type code by its landed label (metro in, metro out, bus, QR bus).
FARE_TYPE_BY_LABEL = {
    "地铁入站": 1,
    "地铁出站": 2,
    "巴士": 3,
    "二维码巴士": 4,
}

# Bike lock status code by label (unlock, lock).
LOCK_STATUS_BY_LABEL = {"开锁": 1, "关锁": 2}

# Person type code by signalling label.
PERSON_TYPE_BY_LABEL = {"RESIDENT": 1, "R": 1, "TOURIST": 2, "T": 2}

# Place class code by signalling label.
PLACE_CLASS_BY_LABEL = {"NORMAL": 1, "TRAINSTATION": 2, "INTERCITY": 3, "PORT": 4, "SCENICREGION": 5}

# Grid dimension version used by each signalling carrier.
GRID_VERSION_BY_CARRIER = {"cu": 20190905, "cm": 20190906}

# Field separator of each signalling carrier.
SEPARATOR_BY_CARRIER = {"cu": "|", "cm": ","}

# Default city plate head, added to bus plates that lack the province character.
PLATE_HEAD = "粤B"
PROVINCE_CHAR = "粤"

# Destinations of nested video messages by event_type.
NESTED_VIDEO_DESTINATIONS = {
    0: "traffic_flow",
    1: "transit_flow",
    2: "traffic_accidents",
    3: "traffic_pedestrians",
    4: "traffic_vehicles",
}

# Flat video message type names, numbered 1 to 15 in this order.
FLAT_VIDEO_TYPE_NAMES = [
    "primary",
    "flowRider",
    "flowPedestrian",
    "countBicycle",
    "flowVehicle",
    "flowBusStop",
    "flowBusVehicle",
    "flowMetro",
    "accident",
    "accidentLane",
    "pedestrianFeature",
    "vehicleFeature",
    "roadBroken",
    "pedestrianTrack",
    "vehicleTrack",
]
