"""Loading real folders of CSV files.  All files are made up for the test."""

import datetime as dt

import pytest

from retailflow.model import ENGLISH_HEADER, FRENCH_HEADER
from retailflow.plans import jobs
from retailflow.sources.warehouse import Warehouse

from tests import fixtures as fx

SWAPPED = "Sale_Date,ID_Sale,Product_Name,Category,Unit_Price,Quantity"
FILES = {
    "landing/boutique_new_york/sales.csv": f'{ENGLISH_HEADER}\n1,2025-01-15,Shirt,Clothing,25.50,2\n2,2025-01-16,"Cap ""S"", red ",Hats,,1\n',
    "archive/boutique_new_york/sales.csv": f"{ENGLISH_HEADER}\n1,2025-01-15,Shirt,Clothing,25.50,1\n",
    "landing/boutique_new_york/swapped.csv": f"{SWAPPED}\n2025-01-15,9,Shirt,Clothing,25.50,2\n",
    "landing/boutique_new_york/old/nested.csv": f"{ENGLISH_HEADER}\n8,2025-01-15,Shirt,Clothing,25.50,2\n",
    "landing/boutique_new_york/notes.txt": "not sales\n",
    "landing/boutique_tokyo/none.csv": f"{ENGLISH_HEADER}\n",
    "landing/boutique_tokyo/blank.csv": "\n",
    "archive/boutique_paris/VENTES.CSV": f"{FRENCH_HEADER}\r\n1,2025-01-15,Été,Vêtements,30.00,3\r\n",
    "landing/elsewhere/sales.csv": f"{ENGLISH_HEADER}\n7,2025-01-15,Shirt,Clothing,25.50,2\n",
}
CATALOGUE = "Nom_Produit_Anglais,Catégorie_Anglais,Nom_Produit_Francais,Catégorie_Francais\nShirt,Clothing,Chemise,Vêtements\n"


@pytest.fixture()
def root(tmp_path):
    for path, text in FILES.items():
        (tmp_path / "files" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / path).write_text(text, encoding="utf-8", newline="")
    (tmp_path / "catalogue.csv").write_text(CATALOGUE, encoding="utf-8")
    return tmp_path


def test_folders_load_once(spark, root):
    inp, wh = fx.golden_inputs(spark), Warehouse(spark, f"{root}/tables")

    def run(day):
        report = jobs.run_folders(f"{root}/files", f"{root}/catalogue.csv", inp.boutiques, inp.fx_rates, wh, dt.datetime(2025, 3, day))
        facts = sorted((r.store_id, r.sale_id, r.product_name, r.quantity, r._source_file) for r in wh.fact().collect())
        return report.where("status = 'loaded'").count(), facts

    # Both files of New York are one batch, in which the greater path wins.
    expected = [("new_york", 1, "Chemise", 2, "landing/boutique_new_york/sales.csv"),
                ("new_york", 2, 'Cap "S", red ', 1, "landing/boutique_new_york/sales.csv"),
                ("paris", 1, "Été", 3, "archive/boutique_paris/VENTES.CSV")]
    assert run(1) == (4, expected)
    assert run(2) == (0, expected)
    (root / "files/landing/boutique_tokyo/new.csv").write_text(f"{ENGLISH_HEADER}\n5,2025-02-01,Shirt,Clothing,100,1\n")
    assert run(3) == (1, expected + [("tokyo", 5, "Chemise", 1, "landing/boutique_tokyo/new.csv")])
