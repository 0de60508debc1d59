"""Crypto-shredding for PII columns: erase a data subject from every version and copy of a table at once.

Each subject's fields are encrypted with AES-GCM using a per-subject data key. The data keys are stored in a key ring
table, encrypted with a master key that the caller stores separately. Erasure rewrites the key ring without the
subjects' data keys and rotates the master key. Once the old master key is destroyed, their fields are unrecoverable in
current tables, earlier versions and backups. Only the value lengths remain visible. No other table is rewritten.
"""

import hmac
import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    sha2,
    unhex,
    when,
)

from orderlake.operators.columns import column
from orderlake.operators.frames import small_frame
from orderlake.operators.joins import skew_join, join_on_keys
from orderlake.sources.warehouse import Transaction, Snapshot

KEY_BYTES = 32
_SECRET_COLUMN = "_secret"


class InvalidMasterKey(ValueError):
    """The master key is not the key ring's current key, or a new master key is too short or was used before."""


def generate_master_key() -> bytes:
    return secrets.token_bytes(KEY_BYTES)


def _fingerprint(master_key: bytes) -> str:
    return hmac.digest(master_key, b"fingerprint", "sha256").hex()


@dataclass(frozen=True)
class KeyRing:
    """A warehouse table with one data key per value of `key`, including null. Erased subjects have a null data key."""

    name: str
    key: str

    def opens_with(self, snapshot: Snapshot, master_key: bytes) -> bool:
        return snapshot.note(f"{self.name}.masters", [])[-1:] == [
            _fingerprint(master_key)
        ]

    def erased(self, snapshot: Snapshot) -> DataFrame:
        """Return the `key` values of all erased subjects."""
        return snapshot.read(self.name).filter(isnull(_SECRET_COLUMN)).select(self.key)

    def issue(self, txn: Transaction, master_key: bytes, subjects: DataFrame) -> None:
        """Generate a data key for each new subject. Erased subjects are skipped, so a reload cannot restore them."""
        subjects = subjects.select(self.key).distinct()
        if self.name in txn:
            subjects = join_on_keys(
                subjects, txn.read(self.name), self.key, "anti", nulls_match=True
            )
        else:
            self._close_with(txn, master_key)
        wrapping_key = self._wrapping(txn, master_key)
        # Spark has no secure random function, but each ciphertext starts with a securely generated 96-bit IV.
        entropy = [
            aes_encrypt(concat_ws(":", lit(prefix), self.key), wrapping_key)
            for prefix in "abc"
        ]
        data_key = unhex(sha2(concat(*entropy), 8 * KEY_BYTES))
        txn.append(
            self.name,
            subjects.withColumn(_SECRET_COLUMN, aes_encrypt(data_key, wrapping_key)),
        )

    def seal(
        self,
        snapshot: Snapshot,
        master_key: bytes,
        df: DataFrame,
        columns: Iterable[str],
    ) -> DataFrame:
        """Encrypt the given string columns. Nulls stay null, and subjects without a data key get nulls.

        Encrypted values can be joined and copied into other tables, as long as the `key` column is included.
        """
        return self._under_secrets(snapshot, master_key, df, columns, aes_encrypt)

    def unseal(
        self,
        snapshot: Snapshot,
        master_key: bytes,
        df: DataFrame,
        columns: Iterable[str],
    ) -> DataFrame:
        """Decrypt columns encrypted by `seal`. Erased subjects get nulls."""
        return self._under_secrets(
            snapshot,
            master_key,
            df,
            columns,
            lambda *args: aes_decrypt(*args).cast("string"),
        )

    def erase(
        self,
        txn: Transaction,
        master_key: bytes,
        new_master_key: bytes,
        subjects: DataFrame,
    ) -> None:
        """Delete the data keys of `subjects` and rotate to a previously unused master key. Idempotent."""
        to_erase = subjects.select(self.key).distinct()
        if (
            self.opens_with(txn, new_master_key)
            and to_erase.subtract(self.erased(txn)).isEmpty()
        ):
            return
        data_key = aes_decrypt(_SECRET_COLUMN, self._wrapping(txn, master_key))
        self._close_with(txn, new_master_key)
        to_erase = to_erase.withColumn("_is_named", lit(True))
        key_ring = join_on_keys(
            txn.read(self.name), to_erase, self.key, "full", nulls_match=True
        )
        rewrapped_key = when(
            isnull("_is_named"),
            aes_encrypt(data_key, self._wrapping(txn, new_master_key)),
        )
        txn.replace(
            self.name, key_ring.select(self.key, rewrapped_key.alias(_SECRET_COLUMN))
        )

    def _close_with(self, txn: Transaction, master_key: bytes) -> None:
        """Register a new master key. Its salt is saved only on commit, so an aborted run's key ring is unreadable."""
        fingerprints = txn.note(f"{self.name}.masters", [])
        if len(master_key) < KEY_BYTES or _fingerprint(master_key) in fingerprints:
            raise InvalidMasterKey(
                f"{self.name} needs a master key of {KEY_BYTES} random bytes that it has not had before"
            )
        txn.set_note(f"{self.name}.masters", [*fingerprints, _fingerprint(master_key)])
        txn.set_note(f"{self.name}.salt", secrets.token_hex(KEY_BYTES))

    def _wrapping(self, snapshot: Snapshot, master_key: bytes) -> Column:
        """Return the key-encryption key as a scalar subquery, since a literal would leak into plans and event logs."""
        if not self.opens_with(snapshot, master_key):
            raise InvalidMasterKey(f"this is not the current master key of {self.name}")
        derived_key = hmac.digest(
            master_key, bytes.fromhex(snapshot.note(f"{self.name}.salt")), "sha256"
        )
        return small_frame(snapshot.spark, "wrapping binary", [(derived_key,)]).scalar()

    def _under_secrets(
        self,
        snapshot: Snapshot,
        master_key: bytes,
        df: DataFrame,
        columns: Iterable[str],
        cipher: Callable[..., Column],
    ) -> DataFrame:
        """Apply `cipher` with each row's data key, decrypted after the join so no shuffle file has a plaintext key."""
        joined = skew_join(df, snapshot.read(self.name), self.key, nulls_match=True)
        with_keys = joined.withColumn(
            _SECRET_COLUMN,
            aes_decrypt(_SECRET_COLUMN, self._wrapping(snapshot, master_key)),
        )
        return with_keys.withColumns(
            {name: cipher(column(name), col(_SECRET_COLUMN)) for name in columns}
        ).drop(_SECRET_COLUMN)
