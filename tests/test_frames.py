"""Binary frame decoders against a byte-level decoding of every landed payload."""

from __future__ import annotations

import datetime as dt
import os
import struct
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from citytrace.plans.frames import bus_frame_decode, detector_frame_decode

SHANGHAI = ZoneInfo("Asia/Shanghai")


def _frames(mid_dir, source):
    t = pq.read_table(os.path.join(mid_dir, "device_frames.parquet"), columns=["frame_id", "source", "payload"]).to_pylist()
    return [(r["frame_id"], bytes(r["payload"])) for r in t if r["source"] == source]


def _text(b):
    return b.replace(b"\x00", b"").replace(b" ", b"").decode("utf-8")


def _f32(b, o):
    return struct.unpack_from("<f", b, o)[0]


def test_bus_frames_decode_like_struct(spark, mid_dir):
    expect = {}
    for fid, b in _frames(mid_dir, "bus_gps"):
        if len(b) < 110:
            continue
        digits = b[88:94].hex()
        try:
            local = dt.datetime.strptime("20" + digits, "%Y%m%d%H%M%S").replace(tzinfo=SHANGHAI)
        except ValueError:
            continue
        lng, lat = _f32(b, 76), _f32(b, 80)
        if not (113 <= lng < 115 and 22 <= lat < 24 and local.year == 2024):
            continue
        sub = _text(b[66:74]) or None
        expect[fid] = (
            _text(b[18:50]), _text(b[50:58]), _text(b[58:66]), sub, b[75], int(local.timestamp()),
            round(lng, 6), round(lat, 6), _f32(b, 94), _f32(b, 98), _f32(b, 84), _f32(b, 106),
        )
    got = {
        r.frame_id: (r.terminal, r.device_id, r.route, r.sub_route, r.status, r.loc_time, r.lng, r.lat, r.speed, r.heading, r.elevation, r.mileage)
        for r in bus_frame_decode(spark, mid_dir).collect()
    }
    assert got.keys() == expect.keys()
    for k, v in expect.items():
        g = got[k]
        assert g[:6] == v[:6]
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[6:], v[6:]))


def test_lane_records_decode_like_struct(spark, mid_dir):
    expect = {}
    for fid, b in _frames(mid_dir, "geomagnetic"):
        body = b[1:]
        for n in range(len(body) // 112):
            r = body[n * 112 : (n + 1) * 112]

            def u16(o, r=r):
                return struct.unpack_from("<H", r, o)[0]

            expect[(fid, n)] = (
                struct.unpack_from("<I", r, 0)[0], struct.unpack_from("<I", r, 4)[0], u16(8),
                u16(10), u16(12), u16(14), u16(16), u16(18),
                _f32(r, 44), _f32(r, 48), _f32(r, 52), struct.unpack_from("<I", r, 64)[0], u16(92),
                r[106:109].replace(b"\x00", b"").decode("utf-8"), r[109],
            )
    got = {
        (r.frame_id, r.rec_no): (
            r.serial, r.rec_time, r.total, r.c1, r.c2, r.c3, r.c4, r.c5, r.speed_max, r.speed_min, r.speed_sum,
            r.occupancy_sum, r.queue_max, r.lane, r.status,
        )
        for r in detector_frame_decode(spark, mid_dir).collect()
    }
    assert got == expect
