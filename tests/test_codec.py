"""Known answers for the byte-level block format rules."""

# Public main-network genesis block payload (the first block of the chain).
GENESIS = bytes.fromhex(
    "0100000000000000000000000000000000000000000000000000000000000000000000003ba3edfd7a7b12b27a"
    "c72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a29ab5f49ffff001d1dac2b7c01010000000100000000"
    "00000000000000000000000000000000000000000000000000000000ffffffff4d04ffff001d01044554686520"
    "54696d65732030332f4a616e2f32303039204368616e63656c6c6f72206f6e206272696e6b206f66207365636f"
    "6e64206261696c6f757420666f722062616e6b73ffffffff0100f2052a01000000434104678afdb0fe55482719"
    "67f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b"
    "8d578a4c702b6bf11d5fac00000000")


def test_python_ripemd160_matches_openssl():
    import hashlib
    import random

    from chainlens.functions.ripemd160 import ripemd160_python
    rng = random.Random(7)
    for size in list(range(130)) + [1000, 5000]:
        data = bytes(rng.randrange(256) for _ in range(size))
        assert ripemd160_python(data) == hashlib.new("ripemd160", data).digest()
    assert ripemd160_python(b"abc").hex() == "8eb208f7e05d987a9b044a8e98c6b087f15a0bfc"
