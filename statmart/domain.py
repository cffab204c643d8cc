"""Domain rules of the Mexican official statistics handled by the pipeline.

Everything specific to the three sources (economic census, population census and
federal fund allocations) lives here as plain data, so the operators stay generic.
"""

from __future__ import annotations

# Spanish month names in calendar order; they are the twelve monthly amount columns
# of the allocation tables and the values of mes_nombre.
MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# The 98 economic-census indicator columns, in the order the source publishes them.
CE_INDICATORS = tuple(
    """
    ue h001a h000a h010a h020a i000a j000a k000a m000a a111a a121a a131a a211a a221a p000c q000a q000b a700a a800a q000c
    q000d p000a p000b o010a o020a m700a p030c a511a m020a m050a m091a h001b h001c h001d h000b h000c h000d h010b h010c
    h010d h101a h101b h101c h101d h203a h203b h203c h203d h020b h020c h020d i000b i000c i000d i100a i100b i100c i100d
    i200a i200b i200c i200d j010a j203a j300a j400a j500a j600a k010a k020a k030a k311a k042a k412a k050a k610a k620a
    k060a k070a k810a k820a k910a k950a k096a k976a k090a m010a m030a m090a p100a p100b p030a p030b q010a q020a q030a
    q400a q900a
    """.split()
)

# The 15 economic-census indicators flagged as key indicators.
CE_KEY_INDICATORS = tuple(
    "ue h001a h000a h010a h020a a111a a121a a131a a211a a221a a700a a800a k000a i000a j000a".split()
)

# The value columns of the economic census's detail table, in its order.
CE_DETAIL_INDICATORS = tuple("ue h001a h000a h010a h020a a111a a121a a131a a211a a221a a700a a800a k000a i000a j000a".split())

# The ten indicators kept by the reduced (tutorial) economic-census tables.
TUTORIAL_CE_INDICATORS = ("ue", "h001a", "h000a", "i000a", "j000a", "k000a", "a111a", "m000a", "p000a", "q000a")

# Key columns of the raw population census. Every other column of cp_datos is an
# indicator (222 in the 2020 edition), so the indicator list follows the table itself.
CP_KEY_COLUMNS = ("id", "anio", "entidad", "mun", "loc", "ageb", "mza", "nom_ent", "nom_mun", "nom_loc", "cvegeo")

# Dictionary entries that describe geography or metadata rather than an indicator.
# Economic census: these 13 names, plus every name starting with "e".
CE_DICTIONARY_EXCLUDED = (
    "entidad",
    "municipio",
    "codigo",
    "id_estrato",
    "sector",
    "subsector",
    "rama",
    "subrama",
    "clase",
    "cvegeo",
    "entidad_federativa",
    "clave_municipio",
    "anio_censal",
)
CE_DICTIONARY_EXCLUDED_PREFIX = "e"

# Population census: these 9 names, and no prefix rule.
CP_DICTIONARY_EXCLUDED = ("entidad", "nom_ent", "mun", "nom_mun", "loc", "nom_loc", "ageb", "mza", "cvegeo")

# Tutorial dictionary filter: raw names compared case-sensitively and untrimmed.
TUTORIAL_DICTIONARY_EXCLUDED = ("ENTIDAD", "MUNICIPIO", "CODIGO", "ID_ESTRATO", "E000")

# Normalized state name -> state code: the 32 state short names without accents,
# plus the historical "distrito federal" for Mexico City.
STATE_ALIASES = (
    ("aguascalientes", "01"),
    ("baja california", "02"),
    ("baja california sur", "03"),
    ("campeche", "04"),
    ("coahuila", "05"),
    ("colima", "06"),
    ("chiapas", "07"),
    ("chihuahua", "08"),
    ("ciudad de mexico", "09"),
    ("distrito federal", "09"),
    ("durango", "10"),
    ("guanajuato", "11"),
    ("guerrero", "12"),
    ("hidalgo", "13"),
    ("jalisco", "14"),
    ("mexico", "15"),
    ("michoacan", "16"),
    ("morelos", "17"),
    ("nayarit", "18"),
    ("nuevo leon", "19"),
    ("oaxaca", "20"),
    ("puebla", "21"),
    ("queretaro", "22"),
    ("quintana roo", "23"),
    ("san luis potosi", "24"),
    ("sinaloa", "25"),
    ("sonora", "26"),
    ("tabasco", "27"),
    ("tamaulipas", "28"),
    ("tlaxcala", "29"),
    ("veracruz", "30"),
    ("yucatan", "31"),
    ("zacatecas", "32"),
)

# The reduced alias table of the tutorial build.
TUTORIAL_STATE_ALIASES = (
    ("ciudad de mexico", "09"),
    ("guanajuato", "11"),
    ("jalisco", "14"),
    ("nuevo leon", "19"),
    ("puebla", "21"),
)

# Accent folding applied to normalized names, in this order. Only the first
# occurrence of each letter is replaced.
ACCENT_FOLDS = (("á", "a"), ("é", "e"), ("í", "i"), ("ó", "o"), ("ú", "u"), ("ü", "u"), ("ñ", "ni"))

# Geographic levels.
CE_GEO_LEVELS = ("nacional", "entidad", "municipio")
CP_GEO_LEVELS = ("nacional", "entidad", "municipio", "localidad", "ageb", "manzana")

# Industry classification levels, from the top, and their sortable chart labels.
SCIAN_LEVELS = ("sector", "subsector", "rama", "subrama", "clase")
SCIAN_LEVEL_LABELS = (
    ("sector", "1. Sector"),
    ("subsector", "2. Subsector"),
    ("rama", "3. Rama"),
    ("subrama", "4. Subrama"),
    ("clase", "5. Clase"),
)

# Composite industry sectors: two-digit prefixes that belong to one sector code.
SCIAN_COMPOSITE_SECTORS = ((("31", "32", "33"), "31-33"), (("48", "49"), "48-49"))
TUTORIAL_COMPOSITE_SECTORS = ((("31", "32", "33"), "31-33"),)

# Budget branch (ramo) labels; any other branch is "Otro (ramo N)".
BRANCH_LABELS = ((28, "Participaciones"), (33, "Aportaciones"), (23, "Provisiones salariales y económicas"))

# Placeholder that stands for NULL inside surrogate keys, as the common
# md5-of-joined-columns convention writes it.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# The 222 indicators of the population census, in the order of the source.
CP_INDICATORS = tuple(
    """
    pobtot pobfem pobmas p_0a2 p_0a2_f p_0a2_m p_3ymas p_3ymas_f p_3ymas_m p_5ymas p_5ymas_f p_5ymas_m p_12ymas p_12ymas_f
    p_12ymas_m p_15ymas p_15ymas_f p_15ymas_m p_18ymas p_18ymas_f p_18ymas_m p_3a5 p_3a5_f p_3a5_m p_6a11 p_6a11_f
    p_6a11_m p_8a14 p_8a14_f p_8a14_m p_12a14 p_12a14_f p_12a14_m p_15a17 p_15a17_f p_15a17_m p_18a24 p_18a24_f p_18a24_m
    p_15a49_f p_60ymas p_60ymas_f p_60ymas_m rel_h_m pob0_14 pob15_64 pob65_mas prom_hnv pnacent pnacent_f pnacent_m
    pnacoe pnacoe_f pnacoe_m pres2015 pres2015_f pres2015_m presoe15 presoe15_f presoe15_m p3ym_hli p3ym_hli_f p3ym_hli_m
    p3hlinhe p3hlinhe_f p3hlinhe_m p3hli_he p3hli_he_f p3hli_he_m p5_hli p5_hli_nhe p5_hli_he phog_ind pob_afro pob_afro_f
    pob_afro_m pcon_disc pcdisc_mot pcdisc_vis pcdisc_leng pcdisc_aud pcdisc_mot2 pcdisc_men pcon_limi pclim_csb pclim_vis
    pclim_haco pclim_oaud pclim_mot2 pclim_re_co pclim_pmen psind_lim p3a5_noa p3a5_noa_f p3a5_noa_m p6a11_noa p6a11_noaf
    p6a11_noam p12a14noa p12a14noaf p12a14noam p15a17a p15a17a_f p15a17a_m p18a24a p18a24a_f p18a24a_m p8a14an p8a14an_f
    p8a14an_m p15ym_an p15ym_an_f p15ym_an_m p15ym_se p15ym_se_f p15ym_se_m p15pri_in p15pri_inf p15pri_inm p15pri_co
    p15pri_cof p15pri_com p15sec_in p15sec_inf p15sec_inm p15sec_co p15sec_cof p15sec_com p18ym_pb p18ym_pb_f p18ym_pb_m
    graproes graproes_f graproes_m pea pea_f pea_m pe_inac pe_inac_f pe_inac_m pocupada pocupada_f pocupada_m pdesocup
    pdesocup_f pdesocup_m psinder pder_ss pder_imss pder_iste pder_istee pafil_pdom pder_segp pder_imssb pafil_ipriv
    pafil_otrai p12ym_solt p12ym_casa p12ym_sepa pcatolica pro_crieva potras_rel psin_relig tothog hogjef_f hogjef_m
    pobhog phogjef_f phogjef_m vivtot tvivhab tvivpar vivpar_hab vivparh_cv tvivparhab vivpar_des vivpar_ut ocupvivpar
    prom_ocup pro_ocup_c vph_pisodt vph_pisoti vph_1dor vph_2ymasd vph_1cuart vph_2cuart vph_3ymasc vph_c_elec vph_s_elec
    vph_aguadv vph_aeasp vph_aguafv vph_tinaco vph_cister vph_excsa vph_letr vph_drenaj vph_nodren vph_c_serv vph_ndeaed
    vph_dsadma vph_ndacmm vph_snbien vph_refri vph_lavad vph_hmicro vph_autom vph_moto vph_bici vph_radio vph_tv vph_pc
    vph_telef vph_cel vph_inter vph_stvp vph_spmvpi vph_cvj vph_sinrtv vph_sinltc vph_sincint vph_sintic
    """.split()
)

# Descriptions of the mart tables' columns, as analysts see them; other columns have none.
MART_DESCRIPTIONS: dict[str, dict[str, str]] = {
    "dim_entidades": {
        "cve_ent": "Clave de entidad (2 caracteres, 01-32)",
        "nombre_entidad": "Nombre oficial de la entidad",
    },
    "dim_municipios": {
        "cvegeo": "Clave geoestadística de 5 caracteres (cve_ent || cve_mun)",
        "cve_ent": "Clave de entidad",
    },
    "dim_scian": {
        "codigo": "Código SCIAN de la actividad",
        "descripcion": "Descripción de la actividad económica",
        "nivel": "Nivel en la jerarquía: sector, subsector, rama, subrama, clase",
        "codigo_padre": "Código del nivel superior (NULL para sectores)",
        "codigo_sector": "Código del sector (maneja compuestos: 31-33, 48-49)",
        "descripcion_sector": "Descripción del sector para labels en BI",
    },
    "dim_estratos": {"id_estrato": "Clave del estrato"},
    "dim_ce_indicadores": {
        "nombre_columna": "Nombre del indicador (minúsculas, coincide con columnas de fct_censo_economico)",
    },
    "dim_cp_indicadores": {
        "nombre_columna": "Nombre del indicador (minúsculas, coincide con columnas de fct_censo_poblacion_*)",
    },
    "dim_fondos_federales": {},
    "fct_censo_economico": {
        "censo_economico_sk": "Clave sustituta sobre el grano completo",
        "nivel_geografico": "Nivel geográfico: nacional, entidad o municipio",
        "nivel_scian": "Nivel SCIAN: sector, subsector, rama, subrama, clase",
        "codigo_sector": "Código del sector SCIAN (maneja compuestos: 31-33, 48-49)",
    },
    "fct_censo_poblacion_municipio": {
        "indicador": "Nombre del indicador (ej. pobtot, pobfem, pea)",
        "descripcion": "Descripción del indicador",
        "valor": "Valor numérico del indicador",
    },
    "fct_censo_poblacion_entidad": {
        "indicador": "Nombre del indicador (ej. pobtot, pobfem, pea)",
        "descripcion": "Descripción del indicador",
        "valor": "Valor numérico del indicador",
    },
    "fct_asignaciones_federales": {
        "asignacion_sk": "Clave sustituta",
        "cve_ent": "Clave de entidad",
    },
    "fct_dof_asignaciones_mensuales": {
        "mes_nombre": "Nombre del mes en español (enero-diciembre)",
        "mes_numero": "Número del mes (1-12) para ordenamiento cronológico",
        "cve_ent": "Clave de entidad",
        "nombre_entidad": "Nombre de la entidad federativa (via dim_entidades)",
        "tipo_ramo": "Tipo de ramo presupuestal (via dim_fondos_federales)",
        "monto": "Monto asignado para el mes",
    },
}

# Population indicators that are ratios: they don't add up over areas.
CP_RATIO_INDICATORS = ("rel_h_m", "prom_hnv", "graproes", "graproes_f", "graproes_m", "prom_ocup", "pro_ocup_c")
