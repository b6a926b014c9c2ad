"""Column names, codes and messages of the business register.

The administrative hierarchy is province (``prov``), regency (``kab``), district (``kec``), village
(``desa``) and neighbourhood (``sls``). ``kd`` marks a code, ``nm`` a name and ``gc`` a value from
the ground check, a visit in which a field officer looks for the business and records its position.
"""

# Register columns in storage order. All are strings.
REGISTER_COLUMNS = (
    "idsbr",
    "nama_usaha",
    "alamat_usaha",
    "kode_wilayah",
    "kdprov",
    "kdkab",
    "kdkec",
    "kddesa",
    "nmprov",
    "nmkab",
    "nmkec",
    "nmdesa",
    "perusahaan_id",
    "status_perusahaan",
    "skor_kalo",
    "kegiatan_usaha",
    "rank_nama",
    "rank_alamat",
    "history_ref_profiling_id",
    "skala_usaha",
    "sumber_data",
    "latitude",
    "longitude",
    "latlong_status",
    "gcid",
    "gcs_result",
    "allow_cancel",
    "allow_edit",
    "allow_flagging",
    "latitude_gc",
    "longitude_gc",
    "latlong_status_gc",
    "gc_username",
)

# Register columns populated by a ground check.
CHECK_COLUMNS = (
    "gcs_result",
    "latitude_gc",
    "longitude_gc",
    "latlong_status_gc",
    "gc_username",
)
CHECK_SCHEMA = (
    "check_id BIGINT, idsbr STRING, "
    + "".join(f"{name} STRING, " for name in CHECK_COLUMNS)
    + "checked_at TIMESTAMP, received_at TIMESTAMP"
)

AREA_CODES = ("kdkab", "kdkec", "kddesa")
AREA_NAMES = ("nmkab", "nmkec", "nmdesa")
FACETS = (*AREA_NAMES, "gc_username")

# The location flag column and the three values that regency offices and dashboards expect in it.
FLAG = "vflag_006"
CONFORMING = "sesuai"
OUTSIDE = "🙅: kode wilayah gc berada diluar kab/kot & tidak sesuai dengan koordinat di peta wilkerstat"
INVALID = "🙅: latlong_status_gc invalid"
FLAGGED_COLUMNS = (*REGISTER_COLUMNS, FLAG)

# The dashboards' label for a regency without a name.
UNKNOWN_REGENCY = "Tidak Diketahui"

# SQL predicates. All comparisons are exact: '1.0' and 'Valid' do not match.
IS_FOUND = "gcs_result = '1'"
IS_CHECKABLE = f"({IS_FOUND} AND latlong_status_gc = 'valid')"
IS_UNCHECKED = "(gcs_result IS NULL OR gcs_result = '')"
IS_REGISTERED_VALID = "latlong_status = 'valid'"
HAS_OFFICER = "gc_username != ''"
IS_OUTSIDE = f"{FLAG} = '{OUTSIDE}'"
IS_INVALID = f"{FLAG} = '{INVALID}'"
IS_ANOMALY = f"{FLAG} != '{CONFORMING}'"
