"""Naming rules that link devices, pods, files, runs and ASes.

All rules are native column expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device types of the testbed: control service, border router, daemon and
# routing-algorithm worker.
DEVICE_TYPES = ("cs", "br", "sd", "rac")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def profile_of(run) -> Column:
    """Control plane of a run: the run name's text before the first ``-``."""
    return F.substring_index(_col(run), "-", 1)


def leading_letters(text) -> Column:
    return F.regexp_extract(_col(text), r"^([A-Za-z]+)", 1)


def device_type_of(device) -> Column:
    """``cs``, ``br``, ``sd`` or ``rac`` from a device name's leading letters, else NULL."""
    t = leading_letters(device)
    return F.when(t.isin(*DEVICE_TYPES), t)


def isd_as_of_device(device) -> Column:
    """``cs1_ff00_0_110_1`` -> ``1-ff00:0:110``: strip the type, then ISD and three AS groups."""
    body = F.regexp_replace(_col(device), r"^[A-Za-z]+", "")
    parts = F.split(body, "_")
    return _isd_as_from_parts(parts)


def isd_as_of_file(file) -> Column:
    """``sd1_ff00_0_110.txt`` -> ``1-ff00:0:110``, by position."""
    body = F.regexp_replace(F.regexp_replace(_col(file), r"\.txt$", ""), r"^[A-Za-z]+", "")
    return _isd_as_from_parts(F.split(body, "_"))


#: A device or reachability file: type, ISD number, three hexadecimal groups and perhaps a number.
ELEMENT_NAME = r"^(?:cs|br|sd|rac)([0-9]+)_([0-9A-Fa-f]+)_([0-9A-Fa-f]+)_([0-9A-Fa-f]+)(?:_[0-9]+)?$"


def isd_as_of_element(name) -> Column:
    """``sd1_ff00_0_110`` or ``cs1_ff00_0_110_1`` -> ``1-ff00:0:110``; NULL for names of another form."""
    n = _col(name)
    return F.when(n.rlike(ELEMENT_NAME), F.regexp_replace(n, ELEMENT_NAME, "$1-$2:$3:$4"))


def _isd_as_from_parts(parts: Column) -> Column:
    ok = F.size(parts) >= 4
    return F.when(
        ok,
        F.concat(
            parts.getItem(0),
            F.lit("-"),
            F.concat_ws(":", F.slice(parts, 2, 3)),
        ),
    )


def pod_parts(pod) -> Column:
    return F.split(_col(pod), "-")


def pod_device_type(pod) -> Column:
    """Type of a ``kathara-<type>...`` pod from the second ``-`` part; NULL for other pods."""
    p = pod_parts(pod)
    t = leading_letters(p.getItem(1))
    return F.when(_col(pod).startswith("kathara-") & t.isin(*DEVICE_TYPES), t)


def pod_hostname(pod) -> Column:
    """The pod name without its last two ``-`` parts."""
    p = pod_parts(pod)
    return F.when(F.size(p) > 2, F.array_join(F.slice(p, 1, F.size(p) - 2), "-"))


def pod_device(pod) -> Column:
    """Device name of a pod: parts without the first and the last three, joined by ``_``."""
    p = pod_parts(pod)
    n = F.size(p) - 4
    return F.when(n > 0, F.array_join(F.slice(p, 2, n), "_"))


def pod_label(pod) -> Column:
    """``cs1-ff00:0:110:1``: the second part, ``-``, then the other device parts joined by ``:``."""
    p = pod_parts(pod)
    n = F.size(p) - 5
    return F.when(
        n >= 0,
        F.concat(p.getItem(1), F.lit("-"), F.array_join(F.slice(p, 3, F.greatest(n, F.lit(0))), ":")),
    )


def cs_device_of_isd_as(name) -> Column:
    """Operator spelling of an AS to its control service: ``1-FF00:0:110`` -> ``cs1_ff00_0_110_1``."""
    body = F.translate(F.lower(_col(name)), "-:", "__")
    return F.concat(F.lit("cs"), body, F.lit("_1"))
