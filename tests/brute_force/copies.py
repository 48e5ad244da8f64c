import zlib

from tests.brute_force.basics import remove_separators, read

__all__ = ["hash_shard_copy"]


def hash_shard_copy(data_dir):
    for row in read(data_dir, "o2o_listings"):
        key = row["listing_id"]
        cleaned_values = [
            remove_separators(row[name])
            for name in ("mark", "pt_ym", "shop_name", "goods_id", "goods_name")
        ]
        yield (
            -1 if key is None else zlib.crc32(str(key).encode()) % 20
        ), key, *cleaned_values, row["price"], row["month_qty"]
