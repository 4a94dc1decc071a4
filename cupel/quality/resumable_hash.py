"""SHA-256 whose state can be saved and resumed in another task, which `hashlib` does not allow."""

import _hashlib
import ctypes

# At least the size of OpenSSL's SHA256_CTX, a flat struct without pointers.
STATE_BYTES = 128


class Sha256:
    """Wrapper for OpenSSL's SHA-256 that can resume from the `state` of an earlier instance."""

    _openssl = None

    def __init__(self, state: bytes | None = None):
        if Sha256._openssl is None:
            # Load the OpenSSL that `hashlib` uses, whether from an extension module or built in.
            Sha256._openssl = ctypes.CDLL(getattr(_hashlib, "__file__", None))
        self._context = ctypes.create_string_buffer(state or b"", STATE_BYTES)
        if state is None:
            self._openssl.SHA256_Init(self._context)

    @property
    def state(self) -> bytes:
        return self._context.raw

    def update(self, data: bytes) -> None:
        self._openssl.SHA256_Update(self._context, data, ctypes.c_size_t(len(data)))

    def hexdigest(self) -> str:
        digest = ctypes.create_string_buffer(32)
        self._openssl.SHA256_Final(
            digest, ctypes.create_string_buffer(self.state, STATE_BYTES)
        )
        return digest.raw.hex()
