"""SQL fragments shared by the jobs' SQL statements (DuckDB dialect).

These state what W is in plain SQL, so each job's SQL can be checked against
its Spark plan.  Source tables are expected as views under their own names.
"""

# Unicode white space (the White_Space property), for stripping names.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-5][0-9]):([0-5][0-9]))?$"
SLASH_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def strip_upper_sql(expr: str) -> str:
    return f"upper(regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'))"


def folded_upper_sql(expr: str) -> str:
    return f"regexp_replace({strip_upper_sql(f'strip_accents({expr})')}, '{WHITE_SPACE_CLASS}+', ' ', 'g')"


def _g(expr: str, pattern: str, i: int) -> str:
    return f"try_cast(regexp_extract({expr}, '{pattern}', {i}) AS INTEGER)"


def parse_date_sql(expr: str) -> str:
    iso = (
        f"try(make_timestamp({_g(expr, ISO_RE, 1)}, {_g(expr, ISO_RE, 2)}, {_g(expr, ISO_RE, 3)}, "
        f"coalesce({_g(expr, ISO_RE, 4)}, 0), coalesce({_g(expr, ISO_RE, 5)}, 0), "
        f"coalesce({_g(expr, ISO_RE, 6)}, 0)))"
    )
    a, b, y = _g(expr, SLASH_RE, 1), _g(expr, SLASH_RE, 2), _g(expr, SLASH_RE, 3)
    slash = f"coalesce(try(make_timestamp({y}, {a}, {b}, 0, 0, 0)), try(make_timestamp({y}, {b}, {a}, 0, 0, 0)))"
    return (
        f"CAST(CASE WHEN regexp_matches({expr}, '{ISO_RE}') THEN {iso} "
        f"WHEN regexp_matches({expr}, '{SLASH_RE}') THEN {slash} END AS TIMESTAMP)"
    )


def brl_sql(expr: str) -> str:
    return f"coalesce('R$ ' || translate(format('{{:,.2f}}', CAST({expr} AS DOUBLE)), ',.', '.,'), 'R$ nan')"


def brl_export_sql(expr: str) -> str:
    mag = f"'R$ ' || translate(format('{{:,.2f}}', abs(CAST({expr} AS DOUBLE))), ',.', '.,')"
    return f"CASE WHEN {expr} IS NULL THEN 'R$ 0,00' WHEN {expr} < 0 THEN '-' || {mag} ELSE {mag} END"


def decimal_comma_sql(expr: str, digits: int = 2) -> str:
    return f"coalesce(replace(format('{{:.{digits}f}}', CAST({expr} AS DOUBLE)), '.', ','), 'nan')"


def short_date_sql(expr: str) -> str:
    return f"coalesce(strftime({expr}, '%d/%m/%Y'), '')"


# Canonical manager per dimension row.
CANONICAL_DIM_SQL = f"""
SELECT d.cpf_cnpj, d.gerente AS gerente_original, coalesce(a.short_name, d.gerente) AS gerente
FROM dimcedentesconsolidado d
LEFT JOIN manager_aliases a ON {strip_upper_sql('d.gerente')} = a.raw_name
"""

# W with every operation column carried along (callers project what they need).
WORKING_ROWS_FULL_SQL = f"""
SELECT f.id_operacao, f.cpf_cnpj_cedente, f.cedente, dm.gerente, f.etapa,
       {parse_date_sql('f.data')} AS data, f.prazo_medio, f.valor_desagio, f.valor_bruto,
       f.captador, f.carregado_em
FROM fato_operacoes f
LEFT JOIN ({CANONICAL_DIM_SQL}) dm ON f.cpf_cnpj_cedente = dm.cpf_cnpj
"""

WORKING_ROWS_SQL = f"""
SELECT cedente, gerente, etapa, data, prazo_medio, valor_desagio, valor_bruto
FROM ({WORKING_ROWS_FULL_SQL}) w_full
"""


def report_sql(rows_sql: str) -> str:
    """The formatted report (lines and TOTAL) over the rows of ``rows_sql``."""
    return f"""
WITH r AS ({rows_sql}),
lines AS (
  SELECT cedente, gerente, etapa,
         {short_date_sql('max(data)')} AS data,
         {brl_sql('coalesce(sum(valor_desagio), 0)')} AS desagio,
         {brl_sql('coalesce(sum(valor_bruto), 0)')} AS valor_operado,
         {decimal_comma_sql('sum(prazo_medio)::DOUBLE / nullif(count(prazo_medio), 0)')} AS prazo_medio
  FROM r WHERE cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
  GROUP BY cedente, gerente, etapa
),
tot AS (
  SELECT 'TOTAL' AS cedente, '' AS gerente, '' AS etapa, '' AS data,
         {brl_sql('coalesce(sum(valor_desagio), 0)')} AS desagio,
         {brl_sql('coalesce(sum(valor_bruto), 0)')} AS valor_operado,
         {decimal_comma_sql("CASE WHEN sum(valor_bruto) > 0 THEN sum(prazo_medio * valor_bruto)::DOUBLE / sum(valor_bruto)::DOUBLE ELSE 0 END")} AS prazo_medio
  FROM r
)
SELECT * FROM lines UNION ALL SELECT * FROM tot
"""
