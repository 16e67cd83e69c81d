"""Reading feed folders: CSV quoting, nulls, file discovery, missing tables, column binding."""

import os
from transitnet.plans.network import NetworkOptions, build_from_feed


def _write(folder, rel, text, bom=False):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(text)


def test_feed_folder_to_road_links(spark, out_dir):
    # Two made-up shapes that share their first stretch, on the central meridian of zone 17.
    rows = ["a,45.0,-81.0,1", "a,45.001,-81.0,2", "a,45.002,-81.0,3", "b,45.0,-81.0,1", "b,45.001,-81.0,2", "b,45.001,-80.999,3"]
    _write(out_dir, "feed/shapes.txt", "\n".join(["shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence", *rows]) + "\n")
    build = build_from_feed(spark, f"{out_dir}/feed", f"{out_dir}/network", opts=NetworkOptions(srid=32617))
    links = build.road_links().collect()
    assert len(links) == 3 and {r.srid for r in links} == {32617}
    lengths = sorted(((r.x2 - r.x1) ** 2 + (r.y2 - r.y1) ** 2) ** 0.5 for r in links)
    assert abs(lengths[0] - 78.8) < 0.2 and all(abs(v - 111.1) < 0.2 for v in lengths[1:])
    assert sum(r.x1 == r.x2 == 500000.0 for r in links) == 2
